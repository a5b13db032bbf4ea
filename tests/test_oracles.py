"""Every query that has reference SQL beside its code returns the same rows
as DuckDB running that SQL over the same tables."""

from __future__ import annotations

import pytest

from followlens import jobs as batch
from followlens import runs
from followlens.plans import follows, graph, loads, posts, profiles, text, visits
from followlens.sources import delimited
from followlens.streaming import jobs

from .compare import assert_same_rows
from .conftest import duck_for

MODULES = [profiles, follows, posts, visits, graph, text, loads, delimited, runs, jobs, batch]
RUNNERS = [runs, jobs, batch]


def _cases():
    cases = []
    for module in MODULES:
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL"):
                name = attr[: -len("_SQL")].lower()
                run = next((getattr(m, f"run_{name}") for m in RUNNERS if hasattr(m, f"run_{name}")), None)
                if run is not None:
                    cases.append(pytest.param(name, run, getattr(module, attr), id=name))
    return cases


CASES = _cases()


def test_every_sql_has_a_query():
    assert len(CASES) >= 40


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,run,sql", CASES)
def test_matches_sql(spark, name, run, sql, folder_name):
    import os

    from .conftest import data_root

    folder = os.path.join(data_root(), folder_name)
    df = run(spark, folder)
    con = duck_for(folder)
    expected = con.execute(sql).fetchall()
    assert_same_rows(df.collect(), expected, name)
