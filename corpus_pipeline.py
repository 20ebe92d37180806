"""From raw documents to a training corpus, one stage after another.

Each stage takes the documents its predecessor kept, drops or changes some, and hands on the
rest: toxic texts go; of near copies one stays; texts that repeat test sets go; secrets are
blotted out; finally documents are sampled so that sources, languages and topics get the
shares wanted of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.llm.fingerprints import near_copy_groups
from streamlens.llm.mixing import with_sampling
from streamlens.llm.phrase_search import phrase_hits, with_contamination
from streamlens.llm.secret_scan import without_secrets
from streamlens.llm.storage import saved
from streamlens.llm.toxicity import text_scorer, train_toxicity_model
from streamlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones among them, finds harmless."""
    model = train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(text_scorer(spark, model)("text") < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near copies.

    Rows repeated with one id count as copies, too; rows without an id are all kept.
    """
    first = near_copy_groups(docs).filter("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").withColumn("_copy", F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id")))
    return kept.filter("_copy = 1").select(docs.columns).unionAll(docs.filter("doc_id IS NULL"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth repeats test items."""
    hits = with_contamination(phrase_hits(docs, read_table(spark, sf_dir, "benchmark")))
    return docs.join(hits.filter("contaminated").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def blot_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every secret replaced by a placeholder."""
    clean = without_secrets(docs)
    return clean.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars")) if "n_chars" in docs.columns else clean


def sample_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample in which large sources, languages and topics give way to small ones, with as
    many tokens as there were. ``copies`` says how often to take each document, next to its
    tokens, topic, weight and the rate behind it."""
    return with_sampling(docs, size=1.0).filter("copies > 0").drop("sampled", "probability")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("contamination", drop_contaminated),
    ("secrets", blot_out_secrets),
    ("mixture", sample_mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` in ``sf_dir``, each saved before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
