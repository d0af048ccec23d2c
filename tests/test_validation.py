import json

import pytest

from callcorpus.functions.validation import check_answer, validate_responses


def answer(score=7, reason="r", present=True, drop=None, dim="innovativeness"):
    doc = {d: {"score": 5, "reason_description": "", "present": False}
           for d in ("innovativeness", "proactiveness", "risk_taking")}
    doc[dim] = {"score": score, "reason_description": reason, "present": present, "extra": 1}
    if drop:
        del doc[dim][drop]
    return json.dumps(doc)


@pytest.mark.parametrize("score, expected", [(0, 0), (10, 10), ("7", 7), (7.0, 7), ("7.0", 7), (True, 1)])
def test_accepted_scores(score, expected):
    out = check_answer(answer(score=score))
    assert out["valid"] and out["innov_score"] == expected


@pytest.mark.parametrize("score", [-1, 11, 7.5, None, "7.5", "seven", [7]])
def test_rejected_scores(score):
    out = check_answer(answer(score=score))
    assert not out["valid"] and out["error"] == "innovativeness.score" and out["error_kind"] == "bad_value"
    assert out["innov_score"] is None


@pytest.mark.parametrize("flag, expected", [("yes", True), ("ON", True), ("Y", True), (1, True), (0, False),
                                            ("off", False), ("F", False), (False, False)])
def test_accepted_flags(flag, expected):
    out = check_answer(answer(present=flag))
    assert out["valid"] and out["innov_present"] is expected


@pytest.mark.parametrize("flag", [2, "maybe", None])
def test_rejected_flags(flag):
    assert check_answer(answer(present=flag))["error"] == "innovativeness.present"


def test_reasons_accept_empty_and_reject_numbers():
    assert check_answer(answer(reason=""))["innov_reason"] == ""
    assert check_answer(answer(reason=5))["error"] == "innovativeness.reason_description"


def test_missing_field_and_not_json():
    out = check_answer(answer(drop="present", dim="risk_taking"))
    assert out["error"] == "risk_taking.present" and out["error_kind"] == "missing_field"
    fenced = "```json\n" + answer() + "\n```"
    assert check_answer(fenced)["error_kind"] == "not_json"
    assert check_answer("[1, 2]")["error_kind"] == "not_json"
    assert check_answer(answer()[:-5])["error_kind"] == "not_json"
    assert check_answer(None)["error_kind"] == "not_json"


def test_present_is_independent_of_score():
    out = check_answer(answer(score=0, present=True))
    assert out["valid"] and out["innov_score"] == 0 and out["innov_present"] is True


def test_spark_validation_matches_python_rules(spark):
    texts = [answer(), answer(score="7"), answer(score=11), "not json", answer(present="maybe"),
             answer(reason="quote \" comma , newline \n unicode é")]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, response string")
    got = {r["id"]: r.asDict() for r in validate_responses(df).collect()}
    for i, t in enumerate(texts):
        expected = check_answer(t)
        for k, v in expected.items():
            assert got[i][k] == v, (i, k)


def test_answers_are_checked_in_small_batches(spark):
    answers = spark.createDataFrame([(answer(),), (None,)], "response string")
    text = validate_responses(answers)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in text and "ArrowEvalPython" not in text
