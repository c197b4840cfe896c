"""From raw documents to a mixed, cleaned and tokenised training corpus.

``run(spark, folder)`` reads the folder's ``documents`` table and applies the
stages in order.  Each stage's result is written as Parquet to the session's
shared folder and read again, so a lost executor never costs more than a stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.llm import byte_bpe, language, mixing, personal_data, simhash
from postwave.sources.tables import read_table
from postwave.sources.workspace import fresh_dir, written


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any language (null or no letters) and predict ``lang`` where it is null.

    A label that a document already has stays.  Without any labelled document there
    is nothing to predict from, and ``lang`` stays null.
    """
    model = language.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.select(F.struct("*").alias("row"), language.predict(F.col("text"), model).alias("found"))
    lang = F.coalesce("row.lang", "found.lang").alias("lang")
    return found.where(F.col("found.lang") != language.UNKNOWN).select(
        *(lang if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle=3, distance=2)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return (docs.withColumn("text", personal_data.redact(F.col("text"), personal_data.fit(docs)))
            .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


PLACE = ["mixture_slot", "mixture_start"]


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give each document its place in the order in which the sources' target weights interleave them.

    Files are not read back in the order they were written, so the place stands in
    two more columns: the mixture is the documents sorted by ``PLACE`` and ``doc_id``.
    """
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "source", "text")
    placed = mixing.mix(rows, mixing.tempered_weights(docs))
    return placed.select(*(F.col("row")[c].alias(c) for c in docs.columns if c not in PLACE),
                         F.col("mix.slot").alias(PLACE[0]), F.col("mix.start").alias(PLACE[1]))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids and their byte offsets of each text, whether they decode to that text, and its place if it has one."""
    both = docs.withColumn("t", byte_bpe.round_trip(F.col("text"), byte_bpe.read_ranks()))
    place = [c for c in PLACE if c in docs.columns]
    return both.select("doc_id", "lang", "source", *place, F.col("t.ids").alias("token_ids"), F.col("t.ends").alias("token_ends"),
                       (F.col("t.decoded") == F.col("text").cast("binary")).alias("lossless"))


STAGES = [
    ("language_id", known_language),
    ("near_duplicates", one_of_each),
    ("personal_data", without_personal_data),
    ("source_mixing", mixed_sources),
    ("byte_bpe", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``; the rows come in mixture order."""
    docs, out = read_table(spark, folder, "documents"), fresh_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        docs = written(spark, stage(spark, docs, folder), f"{out}/{number}-{name}")
    return docs.orderBy(*(c for c in PLACE if c in docs.columns), "doc_id")
