"""Small test corpora. All text is synthetic, and some of it is deliberately corrupted."""

import random
from itertools import accumulate, product

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from streetledger.llm import decontamination

SYLLABLES = ("ka", "lo", "mi", "ne", "su", "ré", "то", "ba", "di", "fo", "gu", "pe")
WORDS = ["".join(parts) for n in (1, 2, 3, 4) for parts in product(SYLLABLES, repeat=n)]
ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(WORDS) + 1)))
DOCUMENTS_DDL = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc_key row size start starts spans fingerprint perplexity keep copies weight lot n copy "
    "host path rule verdict digest payload revisit epoch source_key _route"
).split()


def words(rng: random.Random, n: int) -> list[str]:
    return rng.choices(WORDS, cum_weights=ZIPF_CUM_WEIGHTS, k=n)


def generate_text(rng: random.Random, n: int) -> str:
    return " ".join(words(rng, n))


def frame(
    spark: SparkSession, rows: list[tuple], ddl: str, partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with multiple partitions, padding short rows with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table, ddl).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create documents with extra columns whose names collide with the operators' internal ones."""
    return with_conflicting_columns(frame(spark, rows, DOCUMENTS_DDL))


def read_input_table(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the selected columns of an input table as a list of tuples."""
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def spy_on_fit_row_counts(monkeypatch) -> list[int]:
    """Patch `randomized_svd` and return a list that records the input row count of each fit."""
    row_counts = []
    original_svd = decontamination.randomized_svd

    def svd_spy(matrix, *args, **kwargs):
        to_rows = kwargs.get("to_rows", lambda batches: batches)
        row_counts.append(
            matrix.mapInArrow(
                to_rows, "columns array<int>, values array<float>"
            ).count()
        )
        return original_svd(matrix, *args, **kwargs)

    monkeypatch.setattr(decontamination, "randomized_svd", svd_spy)
    return row_counts
