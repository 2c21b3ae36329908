"""Physical plans: JVM-side operators, pushed-down filters, one JSON parse."""

import pytest

from tests.conftest import data_dir
from tillstream.plans import  topic


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_messages_are_parsed_once(spark):
    plan = plan_of(topic.decode_transactions(spark, data_dir("sf0.001")))
    assert plan.count("from_json") == 1
