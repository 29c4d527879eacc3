"""Five-stage pipeline that turns a raw corpus into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Its output is written as
Parquet to the shared directory and read back as the next stage's ``docs``. All stages but the last preserve the columns
of ``docs``. Null text is treated as empty, empty input produces empty output, and each operator's docstring describes
how it handles null and duplicate ids.

Stages that send text to Python workers apply ``ARROW_BATCH_DEFAULTS`` unless the session already sets them. Results are
evaluated lazily, so a stage called on its own leaves these settings in place. ``run`` restores them when it finishes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wavetally.llm import queries
from wavetally.llm.mixing import mix_sources, compute_source_rates
from wavetally.llm.quality import drop_low_quality
from wavetally.llm.slicing import SLICE_BYTES
from wavetally.session import default_settings
from wavetally.sources.store import TableStore

# Each Arrow batch is buffered off-heap several times on its way to Python, which processes one slice at a time anyway.
ARROW_BATCH_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES)}


def _set_arrow_batch_defaults(spark: SparkSession) -> None:
    for key, value in ARROW_BATCH_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in ``sf_dir``."""
    _set_arrow_batch_defaults(spark)
    return drop_low_quality(
        docs, queries.fit_quality_model(docs, sf_dir), queries.QUALITY_THRESHOLD
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id."""
    return queries.EXACT_DEDUP.drop(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each connected component of near-duplicates."""
    _set_arrow_batch_defaults(spark)
    return queries.NEAR_DEDUP.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the target source weights. Copies keep the original document id."""
    return mix_sources(
        docs,
        compute_source_rates(docs, temperature=queries.MIXING_TEMPERATURE),
        describe=False,
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row and return its chunks with their token ids and positions in the packed sequences."""
    _set_arrow_batch_defaults(spark)
    return queries.pack(docs)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to ``output_dir`` or a new directory."""
    store = TableStore(spark, output_dir)
    docs = queries.read_table(spark, sf_dir, "documents")
    with default_settings(spark, ARROW_BATCH_DEFAULTS):
        for name, stage in STAGES:
            docs = store.keep(name, stage(spark, docs, sf_dir))
    return docs
