"""Inputs at the limits of the parsers: huge numbers, deep nesting, missing declarations."""
from scicorpus.functions.jsonl import classify_line


def test_long_integers_and_deep_nesting_are_valid_json():
    # made up for the test
    assert classify_line('{"text": "a", "n": ' + "9" * 5000 + "}") == ("ok", 1, True, "a")
    deep = "[" * 100_000 + "]" * 100_000
    assert classify_line('{"text": "a]", "n": ' + deep + "}") == ("ok", 1, True, "a]")
    assert classify_line('{"text": "a", "n": ' + deep[:-1] + "}")[0] == "malformed"
    assert classify_line('{"text": "a", "n": ' + deep.replace("[]", "[,]") + "}")[0] == "malformed"
