import pytest

from clickscope.functions import params
from clickscope.operators import products


# Texts damaged on purpose for the test.
@pytest.mark.parametrize("text", ['{"product_status":1} xyz', '{"product_status":1}}', "{'product_status':1}", "{} ] [ {}",
                                  '{"product_status":1}] [{}', '[{"product_status":1}]', '{"product_status":', "1", "", None])
def test_only_one_whole_json_object_has_attributes(spark, text):
    row = products.extract_json(spark.createDataFrame([(text,)], "info string"), "info", ["product_status"]).first()
    assert row.product_status is None


def test_attributes_of_whole_objects(spark):
    texts = [(' {"product_status": 1} ',), ('{"a":1,"a":2,"product_status":"x"}',)]
    rows = products.extract_json(spark.createDataFrame(texts, "info string"), "info", ["product_status"]).collect()
    assert [r.product_status for r in rows] == ["1", "x"]


def test_two_objects_are_no_task_parameter(spark):
    df = spark.createDataFrame([("{}] [{}",), ("{}",), ('{"ages":[1,2]} x',)], "task_param string")
    assert [r[0] for r in df.select(params.param_reason()).collect()] == [params.MALFORMED, None, params.MALFORMED]
