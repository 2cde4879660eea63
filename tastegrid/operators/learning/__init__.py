"""Machine learning alternatives to the rule-based operators: sentiment, aspects, preferences and user segments."""
