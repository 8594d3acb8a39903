"""One JSON value per line: joined records are malformed, and values keep their text."""

from pyspark.sql import functions as F

from curata.functions import jsonline
from curata.operators.ledger import current_status, expand_experiments
from tests.rows import table


def test_only_single_objects_count(spark):
    lines = {'{"a":1}': True, ' {"a":1} ': True, "{}": True, '{"a":1}{"b":2}': False, '{"a":1} x }': False, '{"a":1},{"b":2}': False,
             "[1]": False, "1": False, "": False, "{": False, "null": False,
             '{"question":"q"}]}': False, '{"a":1}}': False, '{"a":1},"x":[2]}': False, '{"a":[{"b":"]}"}]}': True}
    rows = spark.createDataFrame([(x,) for x in lines], "line string").withColumn("v", jsonline.parse(F.col("line")))
    assert {r.line: r.ok for r in rows.select("line", jsonline.is_object(F.col("line"), F.col("v")).alias("ok")).collect()} == lines


def test_values_that_are_no_strings_stay_as_written(spark):
    digits = "1" * 30
    line = '{"o": {"b":1,"a":2}, "f": 1.0, "n": %s, "s": "x", "z": null}' % digits
    rows = spark.createDataFrame([(line,)], "line string").withColumn("v", jsonline.parse(F.col("line")))
    got = rows.select(*[jsonline.text_field(F.col("line"), F.col("v"), k).alias(k) for k in "ofnszq"]).first()
    assert list(got) == ['{"b":1,"a":2}', "1.0", digits, "x", None, None]


def test_null_status_of_the_last_status_event_counts(spark):
    events = table(spark, "run_events", [{"run_id": 1, "seq": 1, "kind": "status", "status": "training"},
                                         {"run_id": 1, "seq": 2, "kind": "status"}, {"run_id": 1, "seq": 3, "kind": "log"}])
    row = current_status(events).first()
    assert row.status is None and row.events == 3


def test_experiment_without_a_name_gets_the_default(spark):
    requests = table(spark, "run_requests", [{"request_id": 1, "channel": "config", "body": '{"models":[{"name":"m"}]}'}])
    assert expand_experiments(requests).first().experiment_name == "default"
    assert expand_experiments(requests, "own").first().experiment_name == "own"
