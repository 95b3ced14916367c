"""Data directory fixtures covering edge-case rows. The insults and the password are synthetic test data."""

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql.types import StructType

from tests.builders import write_table
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text

# Spark may saturate the CPU, which makes Hypothesis timing checks unreliable.
settings.register_profile(
    "beside-spark",
    deadline=None,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("beside-spark")

LEAKED_TEXT = generate_text("leak", 12)
EDGE_CASE_DOCUMENTS = [
    (0, None, None, None, None),
    (1, "", "xx", "a", 0),
    (2, " \n\t!!! ", "xx", "a", 7),
    (3, generate_text("long", 120_000) + " password=made-up-value", "xx", "a", None),
    (4, generate_text("repeated"), "xx", None, 559),
    (4, generate_text("repeated"), "xx", None, 559),
    (4, generate_text("repeated"), None, "b", 559),
    (5, generate_text("one text"), "xx", "a", 559),
    (5, generate_text("another text"), "xx", "a", 559),
    (None, generate_text("no id"), "xx", "b", 559),
    (None, None, "xx", "b", None),
    (6, "𝒳 İstanbul ΟΔΟΣ é 映画 \x00 <|endoftext|>\r\n\x1c", "yy", "b", 41),
    (7, f"{generate_text('before')} {LEAKED_TEXT.upper()}", "xx", "b", 643),
    (8, f"{generate_text('rude')}. You are a worthless idiot.", "xx", "b", 587),
]


def _create_data_dir(
    factory: pytest.TempPathFactory, documents: list, labels: list, benchmark: list
) -> str:
    data_dir = factory.mktemp("corpus")
    for name, ddl, rows in (
        ("documents", DOCUMENT_SCHEMA, documents),
        ("labels", "doc_id long, toxic int, quality int", labels),
        ("benchmark", "item_id long, text string", benchmark),
    ):
        schema = StructType.fromDDL(ddl)
        write_table(
            data_dir / f"{name}.parquet",
            schema,
            [dict(zip(schema.names, row)) for row in rows],
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    labels = [
        (0, 1, 0),
        (1, None, 1),
        (None, 1, 1),
        (4, 0, 1),
        (4, 0, 1),
        (5, 0, None),
        (5, 1, 0),
        (8, 1, 0),
    ]
    labels += [(99, 1, 1)]
    benchmark = [
        (1, LEAKED_TEXT),
        (1, LEAKED_TEXT),
        (None, LEAKED_TEXT),
        (2, None),
        (3, ""),
    ]
    return _create_data_dir(tmp_path_factory, EDGE_CASE_DOCUMENTS, labels, benchmark)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return _create_data_dir(tmp_path_factory, [], [], [])
