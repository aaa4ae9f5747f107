"""Fixtures for the edge-case inputs that every operator must handle."""

import re

import pytest

from tests.llm import corpus


@pytest.fixture
def no_docs(spark):
    return corpus.documents(spark, [])


@pytest.fixture
def odd_docs(spark):
    """Return the edge-case texts with their indices as ids, a duplicated row and a null row."""
    duplicates = [(100, corpus.generate_text(100), "en", "web")] * 2
    records = [*enumerate(corpus.EDGE_CASE_TEXTS), *duplicates, (None, None)]
    return corpus.with_conflicting_columns(corpus.documents(spark, records))


@pytest.fixture
def stays_in_the_jvm(spark, monkeypatch):
    """Fail the test if any DataFrame it writes or collects uses Python workers or a cross join."""
    plans, df_class = [], type(spark.range(0))
    write = df_class.write.fget
    collect = df_class.collect

    def record_plan(df):
        plans.append(corpus.get_executed_plan(df))
        return df

    monkeypatch.setattr(df_class, "write", property(lambda df: write(record_plan(df))))
    monkeypatch.setattr(df_class, "collect", lambda df: collect(record_plan(df)))
    yield
    assert plans and not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", "".join(plans)
    )
