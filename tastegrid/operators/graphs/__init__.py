"""Graph algorithms on edge tables, and analyses of the user-business graph."""
