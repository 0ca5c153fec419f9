import pytest

from formcast.llm import queries, sql
from tests.support import assert_matches_sql, data_dir


@pytest.mark.parametrize(
    "name", ["exact_copies", "repeated_passages", "source_divergence"]
)
def test_report_matches_sql_on_sample_documents(spark, name):
    input_dir = data_dir("sf0.01" if name == "source_divergence" else "sf0.001")
    assert_matches_sql(
        getattr(queries, name)(spark, input_dir), getattr(sql, name.upper()), input_dir
    )
