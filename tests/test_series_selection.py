"""Choosing scraped series by metric name and labels."""

from tidewater.operators import series

# made-up label dumps
GOOD = "__name__ - mem, Namespace - ECS, ServiceName - a - b"
SHUFFLED = "ServiceName - a - b, Namespace - ECS, __name__ - mem"


def _selected(spark, labels, name="mem"):
    texts = [GOOD, GOOD, SHUFFLED, "__name__ - mem, Namespace - ecs", "__name__ - mem", "__name__ - memory, Namespace - ECS",
             "__name__ - mem, Namespace - ECS, Namespace - ECS", "__name__ - mem, Namespace - ECS, broken", None]
    df = spark.createDataFrame([(t,) for t in texts], "series string")
    return [r[0] for r in series.labelled(df, name, labels).collect()]


def test_labels_match_exactly_in_any_order(spark):
    assert _selected(spark, {"Namespace": "ECS"}) == [GOOD, GOOD, SHUFFLED]
    assert _selected(spark, {"Namespace": "ECS", "ServiceName": "a - b"}) == [GOOD, GOOD, SHUFFLED]
    assert _selected(spark, {"ServiceName": "a"}) == []
    assert _selected(spark, {"ServiceName - a": "b"}) == []


def test_name_alone_decides_without_labels(spark):
    assert _selected(spark, {}) == [GOOD, GOOD, SHUFFLED, "__name__ - mem, Namespace - ecs", "__name__ - mem"]
