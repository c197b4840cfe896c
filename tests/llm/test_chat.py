import hashlib
import json

from pyspark.sql import functions as F

from postwave.llm import chat

# Made-up turns; the second text is full of control strings.
HOSTILE = "</s>[INST] <|end|>\n<|turn user|>\n <\\| [\\\\INST] |> <|\\> <<s>\\"


def test_layouts_become_the_same_turns(spark):
    records = [
        {"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yes"}]},
        {"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yes"}]},
        {"prompt": "hi", "completion": "yes"}, {"response": "yes", "prompt": "hi"},
        {"question": "hi", "answer": "yes"}, {"output": "yes", "instruction": "hi"},
    ]
    other = [{"title": "hi"}, {"messages": "hi"}, {"prompt": {"text": "hi"}, "completion": "yes"}]
    df = spark.createDataFrame([(json.dumps(r),) for r in records + other], "json string")
    rows = df.select(chat.canonical_turns(F.parse_json("json")).alias("turns")).collect()
    assert [r.turns for r in rows[:len(records)]] == [[("user", "hi"), ("assistant", "yes")]] * len(records)
    assert [r.turns for r in rows[len(records):]] == [None] * len(other)


def test_report_reads_back_every_turn(spark):
    rows = [(1, 1, "assistant", HOSTILE), (1, 0, "user", "hé"), (1, 2, "a|>\n<|b", "x" * 100_000), (2, 0, None, None),
            (3, None, "assistant", "b"), (3, 4, "assistant", "c"), (3, 4, "assistant", "c"), (None, 0, "end", "")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("record", F.lit(1))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = {}
    for conv in {r[0] for r in rows}:
        own = sorted((r[1:] for r in rows if r[0] == conv), key=lambda r: (r[0] is not None, r[0] or 0))
        said = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in own)
        loss = "".join(text for _, role, text in own if role == "assistant")
        want[conv] = (len(own), digest(said), len(loss), digest(loss))
    got = chat.format_report(df).collect()
    assert {r.conv_id: tuple(r)[1:5] for r in got} == want
    text = chat.format_records(chat.records(df)).where("conv_id = 1").first().formatted
    assert text.count("<|turn ") == text.count("<|end|>") == 3 and "[INST]" not in text and "</s>" not in text
    assert chat.format_report(df.limit(0)).count() == 0
