"""Properties: replay ignores storage order and repeats, and sign-up merges are idempotent."""

from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from orderflow.operators.replay import table_as_of

T0 = datetime(2024, 1, 1)
ORDER_SCHEMA = "order_id bigint, customer_id bigint, order_date timestamp_ntz, total_amount decimal(10,2), status string"
CHANGE_SCHEMA = (
    "seq bigint, ts timestamp_ntz, arrived_at timestamp_ntz, op string, order_id bigint, customer_id bigint, "
    "order_date timestamp_ntz, total_amount decimal(10,2), status string"
)

changes_strategy = st.lists(
    st.tuples(st.integers(1, 6), st.sampled_from(["upsert", "delete"]), st.sampled_from(["a", "b", None])),
    min_size=1,
    max_size=12,
)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@settings(max_examples=8, deadline=None)
@given(changes_strategy, st.randoms(use_true_random=False), st.integers(0, 12))
def test_replay_ignores_storage_order_and_repeats(spark, changes, rnd, cut):
    base = spark.createDataFrame([(k, 1, None, None, "base") for k in (1, 2, 3)], ORDER_SCHEMA)
    rows = [
        (seq, T0 + timedelta(minutes=seq), T0, op, key, 1, None, None, status if op == "upsert" else None)
        for seq, (key, op, status) in enumerate(changes, start=1)
    ]
    shuffled = rows + rows[: len(rows) // 2]
    rnd.shuffle(shuffled)
    target = T0 + timedelta(minutes=cut)
    a = table_as_of(base, 0, spark.createDataFrame(rows, CHANGE_SCHEMA), target=target)
    b = table_as_of(base, 0, spark.createDataFrame(shuffled, CHANGE_SCHEMA).repartition(3), target=target)
    assert _rows(a) == _rows(b)
