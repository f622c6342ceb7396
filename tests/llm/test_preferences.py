from __future__ import annotations

from lectern.llm.preferences import format_preferences

SCHEMA = "pair int, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>, turns int"


def test_prompt_is_the_common_start_and_masks_cover_the_assistant(spark):
    # Made-up chat turns.
    ask, good, bad = ("user", "Hi?"), ("assistant", "Hello é😀"), ("assistant", "No")
    more = ("user", None)
    rows = [(1, [ask, good, more, bad], [ask, good, more, good], 0), (2, [ask, good], [ask, bad], 0),
            (3, [ask, good], [ask], 0), (4, [ask], [ask], 0), (5, None, [ask], 0), (6, [], None, 0),
            (7, [(None, "x"), None], [(None, "x"), None], 0)]
    found = {row["pair"]: row for row in format_preferences(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [found[i]["prompt_turns"] for i in range(1, 7)] == [3, 1, 1, 1, 0, 0]
    assert found[1]["prompt"].count("<|im_start|>") == 3
    assert found[2]["chosen_completion"] == "<|im_start|>assistant\nHello é😀<|im_end|>\n"
    for row in found.values():
        for side in ("chosen", "rejected"):
            text = row[f"{side}_completion"]
            rest = (row[side] or [])[row["prompt_turns"]:]
            spoken = [f"{turn['text'] or ''}<|im_end|>" for turn in rest if turn and turn["role"] == "assistant"]
            assert [text[m["start"]:m["stop"]] for m in row[f"{side}_mask"]] == spoken
    assert found[3]["rejected_completion"] == found[4]["chosen_completion"] == ""
    assert format_preferences(spark.createDataFrame([], SCHEMA)).count() == 0
