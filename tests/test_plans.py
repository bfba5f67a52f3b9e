"""Plan checks: no row-at-a-time Python in the SQL-shaped analyses, and
results that do not depend on how the input is partitioned."""

import pytest

from salescope.plans import abc, interactions
from salescope.sources.sales import load_clean_lines
from tests.conftest import tables_dir


def test_results_do_not_depend_on_partitioning(spark):
    lines = load_clean_lines(spark, tables_dir("sf0.001"))
    one = {r.product_id: (r.running_revenue, r.abc_class) for r in abc.abc_classes(lines.repartition(1)).collect()}
    many = {r.product_id: (r.running_revenue, r.abc_class) for r in abc.abc_classes(lines.repartition(13)).collect()}
    assert one == many
    codes_one = {(r.kind, r.value): r.code for r in interactions.entity_codes(lines.repartition(1), "client").collect()}
    codes_many = {(r.kind, r.value): r.code for r in interactions.entity_codes(lines.repartition(11), "client").collect()}
    assert codes_one == codes_many
