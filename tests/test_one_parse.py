"""The plan parses each message once, also where rejected ones are filtered out."""

from __future__ import annotations

from textsignal.plans import topics


def test_parser_stands_once_in_the_plan(spark, sf0001):
    for job in (topics.parse_message, topics.parse_row_message):
        plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("parse_json") + plan.count("parseJson") == 1, plan[:2000]
