"""Validate every job against its SQL statement, brute-force reference implementation or estimation error bounds."""

import inspect
import random
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from escrutinio.jobs import all_jobs
from escrutinio.sources.tables import SCHEMAS
from escrutinio.statements import load_job_sql
from tests.brute_force import REFERENCE_IMPLEMENTATIONS
from tests.builders import TablesBuilder
from tests.compare import assert_rows_equal, to_sorted_rows, run_sql
from tests.estimates import CHECKS

JOBS = all_jobs()
STATEMENTS = {
    name: statement for name, job in JOBS.items() if (statement := load_job_sql(job))
}
CHECKED_JOB_NAMES = sorted([*STATEMENTS, *REFERENCE_IMPLEMENTATIONS, *CHECKS])
UNSCALABLE_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
KEY_COLUMNS = {
    "fetch_id",
    "page_id",
    "row_id",
    "file_name",
    "ronda",
    "election",
    "kind",
}
NON_NULL_SUFFIXES = ("_c", "_at", "url", "chosen", "comision_id", "csv_text")


def write_corrupted_tables(
    source_dir: str, tables: TablesBuilder, seed: int, corruption_rate: float = 0.03
) -> str:
    """Copy tables, randomly injecting nulls, empty strings, values from other rows and duplicate rows."""
    rng = random.Random(seed)
    for table in SCHEMAS:
        rows = pq.read_table(f"{source_dir}/{table}.parquet").to_pylist()
        if table not in ("level_cache", "unit_files"):
            rows = list({next(iter(row.values())): row for row in rows}.values())
        for source_row in rng.sample(rows, len(rows)):
            row = dict(source_row)
            # Corrupting a list near the root of the hierarchy would leave too few descendants to test with.
            is_upper_level_list = table == "list_docs" and "/mesas/" not in row["url"]
            for column in sorted(row.keys() - KEY_COLUMNS):
                if rng.random() < corruption_rate and not is_upper_level_list:
                    empty_values = (
                        []
                        if column.endswith(NON_NULL_SUFFIXES)
                        or column.startswith("cod_")
                        else [None, ""]
                    )
                    row[column] = rng.choice([rng.choice(rows)[column], *empty_values])
            for _ in range(
                2 if table != "unit_files" and rng.random() < corruption_rate else 1
            ):
                tables.add(table, **row)
    return tables.save()


@pytest.fixture(scope="module", params=["sample", "roughened", "empty"])
def data_set(request, data_root, tmp_path_factory):
    if request.param == "sample":
        return request.param, str(data_root / "sf0.01")
    tables = TablesBuilder(tmp_path_factory.mktemp(request.param))
    return request.param, (
        tables.save()
        if request.param == "empty"
        else write_corrupted_tables(data_root / "sf0.001", tables, seed=7)
    )


def check_job(spark, name: str, data_dir: str, realistic: bool) -> None:
    result_df = JOBS[name](spark, data_dir)
    physical_plan = result_df._jdf.queryExecution().simpleString()
    assert not [
        operator for operator in UNSCALABLE_OPERATORS if operator in physical_plan
    ]
    actual = result_df.toArrow()
    assert len(actual) or not realistic
    if name in STATEMENTS:
        expected = run_sql(STATEMENTS[name], data_dir)
        assert actual.column_names == expected.column_names
        assert_rows_equal(actual, expected)
    elif name in REFERENCE_IMPLEMENTATIONS:
        assert_rows_equal(actual, REFERENCE_IMPLEMENTATIONS[name](data_dir))
    else:
        CHECKS[name](to_sorted_rows(actual), data_dir, realistic)


@pytest.fixture(scope="module")
def outcomes(request, spark, data_set):
    """Yield a future per selected job check on one dataset. Run concurrently because each leaves most cores idle."""
    kind, data_dir = data_set
    cases = (
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    )
    job_names = [case["name"] for case in cases if case["data_set"] == kind]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        name: pool.submit(check_job, spark, name, data_dir, realistic=kind == "sample")
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CHECKED_JOB_NAMES)
def test_job_matches_reference_result(outcomes, name):
    outcomes[name].result()
