"""Build small test corpora. All texts, hosts and benchmark items in these tests are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from escrutinio.llm.tables import SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f",
    "\n",
    "x",
    "two words",
    "\0",
    "ÀÉ İß 😀 \xa0 \x1c 漢字",
    "a\r\nb\r\n",
    "z" * 5_000,
]


def prose(n_words: int, seed: int) -> str:
    """Generate text from random synthetic words, with four sentences per line."""
    rng = random.Random(seed)
    syllables = "ba ke li mo nu ra se ti vo wu an el is or un".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 4]) for start in range(0, len(sentences), 4)
    )


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def _table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_dataframe(
    spark: SparkSession, rows, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    return spark.createDataFrame(_table(rows, schema), schema)


def save_corpus(data_dir: Path, **tables) -> str:
    """Write the corpus tables as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_sample_rows(data_dir: Path, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(data_dir / f"{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows as dictionaries, keyed by the first column."""
    return {row[df.columns[0]]: row for row in df.toArrow().to_pylist()}


def plan_of(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
