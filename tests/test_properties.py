"""Properties that hold for any input: shares, cohort starts, partition independence."""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wayfare.operators.ids import dense_ids
from wayfare.plans import analytics as A
from wayfare.sources.tables import TableFolder


def test_class_mix_sums_to_100_per_group(spark, data_root):
    t = TableFolder(spark, f"{data_root}/odd")
    totals = defaultdict(float)
    for r in A.ticket_class_mix(t("ticket_prices"), t("flights"), t("guests"), t("user_loyalty")).collect():
        totals[r.loyalty_group] += r.percentage
    assert totals and all(abs(v - 100) < 1e-9 for v in totals.values())


def test_every_cohort_starts_at_100(spark, data_root):
    t = TableFolder(spark, f"{data_root}/odd")
    rows = A.cohort_retention(t("hotel_reservations")).collect()
    own = [r.retention_rate for r in rows if r.cohort_month == r.activity_month]
    assert own and all(v == 100.0 for v in own)
    assert all(0 < r.retention_rate <= 100 for r in rows)


def test_results_do_not_depend_on_partitioning(spark, data_root):
    t = TableFolder(spark, f"{data_root}/odd")

    def run(parts):
        hr = t("hotel_reservations").repartition(parts)
        return sorted(map(tuple, A.guest_revenue_loyalty_corrected(
            t("guests").repartition(parts), hr, t("ticket_prices").repartition(parts),
            t("flights"), t("rent_reservations"), t("user_loyalty")).collect()))

    assert run(1) == run(13)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.integers(-50, 50)), min_size=0, max_size=60),
       st.integers(5, 40))
def test_dense_ids_follow_sorted_order(spark, values, parts):
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v int, i int")
    got = {r.i: r.n for r in dense_ids(df, ["v", "i"], id_col="n",
                                       partitions=parts).collect()}
    order = sorted(range(len(values)), key=lambda i: (values[i] is None, values[i] or 0, i))
    assert got == {i: pos + 1 for pos, i in enumerate(order)}
