"""Brute-force reference implementations of topic modelling: dense, in memory, and using different algorithms."""

import shutil

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from tastegrid.queries import places_sql, recommendations_sql, text_sql, topics_sql
from tastegrid.sources.tables import input_path
from tests.awkward_rows import NEW_YEAR
from tests.comparing import run_sql, to_pandas


def tfidf_matrix(data_dir: str) -> pd.DataFrame:
    entries = to_pandas(run_sql(topics_sql.TFIDF, data_dir))
    return entries.pivot(
        index=["review_id", "sentence_idx"], columns="term", values="weight"
    ).fillna(0)


def topic_weights(
    x: pd.DataFrame, topics: pd.DataFrame, l1: float = 0.05, l2: float = 0.05
) -> pd.DataFrame:
    """Compute the sentence-topic weight matrix by running coordinate descent to convergence."""
    h = topics.reindex(columns=x.columns).fillna(0).to_numpy()
    gram = h @ h.T + l2 * np.eye(len(h))
    products = x.to_numpy() @ h.T - l1
    w = np.zeros_like(products)
    w_prev = np.ones_like(products)
    while np.abs(w - w_prev).max() > 1e-14:
        w_prev = w.copy()
        for t in range(len(h)):
            w[:, t] = np.maximum(
                0, w[:, t] + (products[:, t] - w @ gram[t]) / gram[t, t]
            )
    return pd.DataFrame(np.where(w > 1e-6, w, 0), x.index, topics.index)


def stored_topic_weights(data_dir: str) -> pd.DataFrame:
    topics = to_pandas(run_sql("FROM topic_terms", data_dir)).pivot(
        index="topic", columns="term", values="weight"
    )
    return topic_weights(tfidf_matrix(data_dir), topics)


def dominant_topics(weights: pd.DataFrame) -> pd.Series:
    weights = weights[weights.any(axis=1)]
    is_max = weights.ge(weights.max(axis=1) - 1e-9, axis=0)
    return is_max.iloc[:, ::-1].idxmax(axis=1).rename("topic")


def nmf_objective(
    x: pd.DataFrame, topics: pd.DataFrame, l1: float = 0.05, l2: float = 0.05
) -> float:
    w = topic_weights(x, topics, l1, l2).to_numpy()
    h = topics.reindex(columns=x.columns).fillna(0).to_numpy()
    penalties = sum(l1 * factor.sum() + l2 / 2 * (factor**2).sum() for factor in (w, h))
    return 0.5 * ((x.to_numpy() - w @ h) ** 2).sum() + penalties


def run_reference_pipeline(
    data_dir, work_dir, topic_terms, remap_topic=lambda topic: topic
):
    """Run the four jobs in sequence, each overwriting the next job's input table in `work_dir`."""
    for name in ("lexicon", "stop_words"):
        shutil.copyfile(input_path(data_dir, name), input_path(work_dir, name))
    pq.write_table(topic_terms, input_path(work_dir, "topic_terms"))
    pq.write_table(
        run_sql(places_sql.SELECT_REVIEWS, data_dir), input_path(work_dir, "reviews")
    )
    opinions = run_sql(
        f"SELECT * REPLACE (string_split(nouns, ' ') AS nouns) FROM ({text_sql.MINE_OPINIONS})",
        work_dir,
    )
    pq.write_table(opinions, input_path(work_dir, "noun_sentences"))
    topics = dominant_topics(stored_topic_weights(work_dir)).map(remap_topic)
    scored_sentences = to_pandas(opinions).join(
        topics, on=["review_id", "sentence_idx"]
    )
    scored_sentences.assign(posted_at=NEW_YEAR).to_parquet(
        input_path(work_dir, "scored_sentences")
    )
    return run_sql(recommendations_sql.RECOMMEND_RESTAURANTS, work_dir)
