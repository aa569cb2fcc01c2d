"""The corpus pipeline keeps good documents once, in training order. All texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tarmac.llm.mixing import plan_mixture
from tarmac.session import run_folder, write_and_read


def made_up_documents(spark, n: int):
    rng = random.Random(9)
    letters = "abcdefghijklmnoprstuvwyz"
    words = ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(2000)]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(300, 900))), "en", "xyz"[i % 3], 0) for i in range(n)]
    rows += [(n, None, "en", "x", 0), (n + 1, "", None, None, 0), (n + 2, "junk " * 900, "en", "x", 0), (n + 3, *rows[0][1:])]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def test_sequences_follow_the_training_order(spark):
    docs = write_and_read(made_up_documents(spark, 1500), f"{run_folder(spark, 'order-test')}/documents")
    taken = plan_mixture(docs).select("doc.doc_id", F.explode("copies.position").alias("position"))
    position = {r["doc_id"]: r["position"] for r in taken.groupBy("doc_id").agg(
        F.count("*").alias("n"), F.first("position").alias("position")).filter("n = 1").collect()}
    mixed = corpus_pipeline.source_mixture(spark, docs, "")
    assert mixed.columns == docs.columns
    path = f"{run_folder(spark, 'order-test')}/mixed"
    mixed.write.parquet(path)
    files = spark.read.parquet(path)
    assert files.select("_metadata.file_name").distinct().count() > 3
    pieces = corpus_pipeline.packing(spark, files, "").select("doc_id", "sequence_id").collect()
    pairs = np.array([(p["sequence_id"], position[p["doc_id"]]) for p in pieces if p["doc_id"] in position])
    ranks = [np.unique(column, return_inverse=True)[1] for column in pairs.T]
    assert np.corrcoef(*ranks)[0, 1] > 0.9


def test_the_pipeline_drops_junk_and_copies_and_packs_the_rest(spark, scratch):
    docs = made_up_documents(spark, 60)
    docs.write.parquet(f"{scratch}/documents.parquet")
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, scratch).select("doc_id").distinct().collect()}
    assert kept <= set(range(60)) and len(kept) > 40  # the mixture leaves some of a source out


def test_an_empty_corpus_gives_no_sequence(spark, scratch):
    made_up_documents(spark, 1).limit(0).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
