"""Every job with reference SQL returns exactly the SQL's rows, on clean and on dirty data."""

from __future__ import annotations

import pytest

from ratings_engine.plans import jobs, reference_sql
from ratings_engine.streaming import streams
from tests.compare import diff, duck

STREAM_JOBS = {n for n in reference_sql.names() if n.startswith("stream_")}


def job(name: str):
    return getattr(streams, name) if name in STREAM_JOBS else getattr(jobs, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql.names())
def test_matches_reference_sql(spark, name, folder):
    from tests.conftest import data_root

    data_dir = f"{data_root()}/{folder}"
    problem = diff(job(name)(spark, data_dir), duck(data_dir), reference_sql.text(name))
    assert problem is None, problem
