"""From raw documents to the tokens of a training mix.

Toxic documents go, one document of every near-duplicate group stays, personal
data is masked, the sources are mixed to their target weights, and the mix is
tokenized. Every stage is stored before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.llm.mixing import mixture
from tripweave.llm.personal_data import without_personal_data
from tripweave.llm.simhash import near_duplicate_groups
from tripweave.llm.storage import ROW_ID, materialized, with_row_ids
from tripweave.llm.tokens import tokenized
from tripweave.llm.toxicity import REJECT_AT, fit_toxicity, toxicity_score
from tripweave.sources.catalog import read_table


def without_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the rejection threshold of a model fitted on the labelled ones."""
    machine = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity_score(F.col("text"), machine) < REJECT_AT)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of every near-duplicate group: one with the smallest id, or without an id if none has any."""
    rows = with_row_ids(docs, "corpus-near_duplicates")
    ordered = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *ROW_ID)
    copies = near_duplicate_groups(rows.withColumn("doc_id", ordered)).where("doc_id <> component_id")
    return rows.join(copies.select(*[f"doc_id.{c}" for c in ROW_ID]), ROW_ID, "left_anti").select(docs.columns)


def with_masked_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` counted anew."""
    return without_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rows as often as the mix takes them: those it leaves out are gone, others can appear up to three times."""
    rows = with_row_ids(docs, "corpus-mixing")
    taken = mixture(rows, carried=ROW_ID).where("copies > 0")
    taken = taken.select(*ROW_ID, F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    return rows.join(taken, ROW_ID).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Ids of every text of the mix, the ids' number, and the length of the text they decode to."""
    return tokenized(docs).select("doc_id", "ids", F.size("ids").alias("n_tokens"), F.length("decoded").alias("n_chars"))


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near_duplicates", one_of_each_group),
    ("personal_data", with_masked_data),
    ("mixing", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
