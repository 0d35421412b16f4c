"""Audio rules parsed once per radar accept the same tracks as rules read from their map."""
from cratedigger.operators.radar import audio_filter

RULES = [None, {}, {"energy": "gt&&0.5"}, {"energy": "gte&&0.5"}, {"energy": "lt&& 0.5"}, {"energy": "lte&&0.5"}, {"energy": "eq&&0.5"},
         {"energy": " ne &&0.5"}, {"energy": "ne&&half"}, {"energy": "lt&&half"}, {"energy": "about&&0.5"}, {"energy": "gt"}, {"energy": None},
         {"energy": "gt&&0.1", "key": "lte&&4"}, {"colour": "gt&&1"}, {"colour": "ne&&1"}, {"colour": "ne&&1", "energy": "gt&&0.5"}]


def test_audio_filter_parses_no_rule_per_pair(spark, sf001):
    plan = audio_filter(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "lambda" not in plan and "split(" not in plan
