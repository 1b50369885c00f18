"""From raw documents to packed training sequences, in five stages.

Each stage works on all documents that the one before it kept.  Its result is written to
shared storage and read back, so a lost executor never costs more than one stage.  All
stages but the last return the columns of ``documents``; extra columns pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinescope.llm.decontamination import contamination
from cinescope.llm.jaccard_join import similar_documents
from cinescope.llm.language_id import UNDETERMINED, language_prototypes, predict_languages
from cinescope.llm.packing import pack_documents
from cinescope.llm.substring_dedup import cut_repeats
from cinescope.llm.tokens import default_vocabulary
from cinescope.session import materialize, run_dir
from cinescope.sources.tables import read_table


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``rejected``; these are written first, so the join knows their size."""
    ids = materialize(rejected.select("doc_id").distinct(), run_dir(docs.sparkSession, "rejected"))
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns)


def with_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str, languages: tuple[str, ...] = ()) -> DataFrame:
    """Keep texts in the given languages, or in any if none are given, and leave out those without a letter.

    Languages are learnt from the documents' labels; without any label every text with a letter is kept.  Rows
    without an id are left out, as later stages name what they remove by its id.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    prototypes = language_prototypes(docs)
    if not prototypes:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    wanted = F.col("lang_pred").isin(*languages) if languages else F.col("lang_pred") != UNDETERMINED
    return without(docs, predict_languages(docs, prototypes).where(~wanted))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of copies and near copies, which share four fifths of their runs of five words.

    Of several rows with that id one is kept.
    """
    kept = without(docs, similar_documents(docs, words=5, percent=80).where("component_id <> doc_id"))
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    repeated = materialize(repeated, run_dir(spark, "repeated"))
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that also occur earlier; other texts stay as they are, and a text with nothing left goes."""
    cut = cut_repeats(docs)
    columns = {name: F.col("document")[name] for name in docs.columns}
    columns["text"] = F.coalesce("kept", columns["text"])
    if "n_chars" in columns:
        columns["n_chars"] = F.coalesce(F.length("kept"), columns["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return cut.where("kept is null or kept <> ''").select([column.alias(name) for name, column in columns.items()])


def without_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that consist of benchmark passages to a twentieth or more."""
    return without(docs, contamination(docs, read_table(spark, sf_dir, "benchmark")).where("contaminated"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents, cut and ordered into training sequences."""
    return pack_documents(docs, default_vocabulary())


STAGES = [
    ("language ID", with_known_language),
    ("n-gram Jaccard join", one_of_each_group),
    ("substring dedup", without_repeated_passages),
    ("benchmark decontamination", without_benchmark_texts),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs, path = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = materialize(stage(spark, docs, sf_dir), f"{path}/{number}")
    return docs
