"""Phrase counts against a plain parse; held-out accuracy on made-up languages."""

from __future__ import annotations

import random
import timeit

from lexicart.llm import language as lg


def plain_phrases(text, sample):
    count, at = 0, 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at : at + size + 1] in sample:
            size += 1
        count, at = count + 1, at + size
    return count


def speak(rng, parts, words):
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randrange(1, 4))) for _ in range(words))


PARTS = {"aa": ["the", "ing", "er", "on"], "bb": ["que", "ou", "é", "on"], "cc": ["sch", "ung", "ö", "er"]}


def test_letters_are_found_quickly_and_numbers_of_every_script_left_out():
    rng = random.Random(6)
    signs = ["a", "É", "ж", "漢", " ", "7", "_", "²", "½", "\u2460", "\U00010107", "\U0001d7ce", "-"]
    for text in ("".join(rng.choices(signs, k=9)) for _ in range(3000)):
        letters = "".join(c if c.isalpha() else " " for c in text.lower())
        assert lg.letters_only(text) == " ".join(letters.split())
    text = speak(rng, PARTS["bb"], 20_000)
    took = [min(timeit.repeat(lambda: f(text), number=1, repeat=5)) for f in (lg.letters_only, lambda t: lg._NOT_LETTERS.sub(" ", t))]
    assert took[0] < took[1] / 2


def test_phrases_equal_a_plain_parse(monkeypatch):
    rng = random.Random(4)
    samples = {k: speak(rng, p, 60) for k, p in PARTS.items()}
    texts = [speak(rng, p, 30) for p in PARTS.values()] + ["x", "", "zzz the"]
    got = lg.PhraseCounter(samples).count(texts)
    for i, t in enumerate(texts):
        assert got[i].tolist() == [plain_phrases(t, samples[k]) for k in sorted(samples)]


def test_held_out_texts_and_odd_rows(spark, tmp_path):
    rng = random.Random(5)
    names = sorted(PARTS)
    rows = [(i, speak(rng, PARTS[names[i % 3]], rng.choice([12, 60, 900])), names[i % 3]) for i in range(300)]
    rows += [(300, None, "aa"), (301, "12 .. 3 x² ½".replace("x", ""), "aa"), (302, "", None), (None, rows[0][1], None)] + [rows[0]] * 20
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    got = lg.document_languages(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    found = {r["doc_id"]: r for r in got}
    held = [i for i in range(300) if found[i]["held_out"]]
    assert 60 < len(held) < 140 and sum(found[i]["lang_pred"] == names[i % 3] for i in held) >= 0.98 * len(held)
    assert {found[i]["lang_pred"] for i in (300, 301, 302)} == {"und"} and found[None]["lang_pred"] == names[0]
    assert all(0 <= r["score"] <= 1 for r in got)


def test_long_texts_leave_room_for_all_others(spark):
    rows = [("aa", f"{'long ' * 2000}{chr(97 + i)}") for i in range(6)] + [("aa", f"short {chr(97 + i) * 5}") for i in range(20)]
    sample = lg.labelled_samples(spark.createDataFrame(rows, "lang string, text string"), chars=5000)["aa"]
    assert 4900 < len(sample) <= 5000
    assert all(text in sample for _, text in rows[6:])
    assert lg.pieces(["ab", "cde"], 100) == "ab cde"


def test_no_labelled_text(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    assert lg.labelled_samples(docs) == {}
    clashing = docs.selectExpr("doc_id", "text", "'x' AS lang_pred", "1 AS score")
    assert [tuple(r) for r in lg.predict_languages(clashing, {}).collect()] == [(1, "und", 0.0)]
