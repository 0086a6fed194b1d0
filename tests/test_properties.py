"""Property tests on small built inputs, checked against plain sequential models."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from emporia.operators import inventory

from test_inventory import _replay

stock_rows = st.lists(st.tuples(st.integers(1, 3), st.integers(0, 40)), min_size=1, max_size=6)
line_rows = st.lists(st.tuples(st.integers(1, 3), st.integers(1, 30)), min_size=1, max_size=25)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(stock_rows, line_rows, st.integers(1, 9))
def test_allocation_matches_sequential_model(spark, stock, lines, width):
    """Stock never goes negative, units are conserved, and bucket width does not matter."""
    stock_t = [(i + 1, p, i + 1, inv) for i, (p, inv) in enumerate(stock)]
    lines_t = [(i + 1, p, q, i + 1) for i, (p, q) in enumerate(lines)]
    sdf = spark.createDataFrame(stock_t, "stock_id bigint, product_id bigint, storage_id bigint, inventory bigint")
    ldf = spark.createDataFrame(lines_t, "line_id bigint, product_id bigint, quantity int, o bigint")
    out = inventory.allocate_lines(ldf, sdf, ["o"], F.floor(F.col("o") / width))
    got = {r.stock_id: r.inventory_after for r in out["stock"].collect()}
    assert got == _replay([(i, p, q) for i, p, q, _ in lines_t], [(s, p, inv) for s, p, _, inv in stock_t])
    assert min(got.values()) >= 0
    taken = sum(r.units for r in out["picks"].collect())
    short = sum(r.shortfall for r in out["shortfall"].collect())
    assert taken + short == sum(q for _, q in lines)
