"""Bounded samples of labelled texts, on which the classifiers are fitted."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def share_of_ids(parts: int, part: int) -> Column:
    """Whether a document belongs to one of ``parts`` equal shares, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> tuple[list[str], np.ndarray]:
    """Texts and 0/1 labels of at most ``most`` documents, the same ones in every run.

    They are chosen from the labels by a hash of the id, so only the chosen texts are moved.
    """
    chosen = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"] or "", r["label"]))
    return [r["text"] or "" for r in rows], np.array([r["label"] for r in rows], np.float64)
