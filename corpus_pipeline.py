"""From raw documents to encoded training text, in five stages.

Each stage takes the documents that the stage before it kept and writes what it
keeps, so a stopped run loses one stage at most:

1. ``quality_filter`` drops documents that the quality classifier rejects;
2. ``exact_dedup`` keeps one document of each text;
3. ``near_dedup`` keeps one document of each group of near duplicates;
4. ``mix_sources`` repeats or samples the documents of each source to its weight;
5. ``encode`` turns the texts into token ids.

All stages but the last return the columns of the input documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import byte_bpe, exact_dedup, mixing, near_dedup, quality
from tidewater.llm.scratch import Scratch
from tidewater.session import read_table

#: Documents with a lower quality score are rejected.
LEAST_QUALITY = 0.3


def quality_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the ``labels`` table, gives :data:`LEAST_QUALITY` or more."""
    model = quality.train_classifier(docs, read_table(spark, sf_dir, "labels"))
    return quality.keep_good(docs, model, LEAST_QUALITY)


def exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, blanks aside."""
    return exact_dedup.drop_duplicates(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles overlap by 80 percent or more."""
    return near_dedup.drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the source weights 1, 2, 3 in turn take them."""
    return mixing.take_mix(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every document, by the vocabulary in the folder TOKENIZER_DIR names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_bpe.encode_texts(docs, path).select("doc_id", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("quality_filter", quality_filter),
    ("exact_dedup", exact_duplicates),
    ("near_dedup", near_duplicates),
    ("mix_sources", source_mix),
    ("encode", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` table, each written to the shared folder and read again."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir), name)
    return docs
