"""Language, rules, classifier, licenses, personal data, mixing and pieces on small texts."""

import pickle
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import classifier, langid, licenses, mixing, pieces, privacy, textstats, weak_rules

WORDS = {
    "en": "the of and to in that was his with had from which this have they were their".split(),
    "de": "der die und das nicht sich auch wurde eine einem werden zwischen größe über".split(),
}


def made_up_text(rng, lang, n=60):
    return " ".join(rng.choices(WORDS[lang], k=n))


# --- language ----------------------------------------------------------------

def longest_pieces(sample, text):
    """Greedy phrases of ``text`` in ``sample``, by plain search."""
    n = i = 0
    while i < len(text):
        k = 1
        while i + k < len(text) and text[i:i + k + 1] in sample:
            k += 1
        n, i = n + 1, i + k
    return n


def test_phrases_equal_plain_search(monkeypatch):
    rng = random.Random(4)
    samples = {lang: made_up_text(rng, lang, 300).encode() for lang in WORDS}
    model = langid.LanguageModel.train(samples)
    texts = [made_up_text(rng, rng.choice(["en", "de"]), rng.randrange(1, 90)) + rng.choice(["", " qqq", " ça"])
             for _ in range(40)] + ["Alle " * 2000]
    folded = lambda b: bytes(langid._FOLD[np.frombuffer(b, np.uint8)])
    joined = np.frombuffer("".join(texts).encode(), np.uint8)
    got = model.phrases(joined, np.cumsum([len(t.encode()) for t in texts]))
    for k, lang in enumerate(model.languages):
        for i, text in enumerate(texts):
            assert got[k, i] == longest_pieces(folded(samples[lang]), folded(text.encode()))


def test_size_of_a_language():
    rng = random.Random(5)
    sample = made_up_text(rng, "de", 9000).encode()[:langid.SAMPLE_BYTES]
    assert len(sample) == langid.SAMPLE_BYTES and len(pickle.dumps(langid.LanguageModel.train({"de": sample}))) < 1 << 20


def test_samples_come_from_whole_texts(spark):
    # Made-up texts that begin with a notice in another language than theirs.
    rng = random.Random(16)
    rows = [(i, made_up_text(rng, "en" if lang == "de" else "de", 200) + made_up_text(rng, lang, 4000), lang)
            for i, lang in enumerate(["en", "de"] * 40)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    asked = spark.createDataFrame([(i, made_up_text(rng, lang), lang) for i, lang in enumerate(["en", "de"] * 20)], known.schema)
    assert all(r.lang_pred == ["en", "de"][r.doc_id % 2] for r in langid.identify_languages(asked, known).collect())


def test_language_of_unseen_texts(spark):
    rng = random.Random(6)
    rows = [(i, made_up_text(rng, lang), lang) for i, lang in enumerate(["en", "de"] * 60)]
    known = spark.createDataFrame(rows[:80], "doc_id long, text string, lang string")
    asked = spark.createDataFrame(rows[80:] + [(900, None, "en"), (901, "12 !", "de"), (902, "", None)], known.schema)
    got = {r.doc_id: (r.lang_pred, r.score) for r in langid.identify_languages(asked, known).collect()}
    assert all(got[i][0] == lang and .5 < got[i][1] <= 1 for i, _, lang in rows[80:])
    assert [got[i] for i in (900, 901, 902)] == [("und", 0)] * 3


def test_languages_without_labels(spark, odd_docs, no_docs):
    assert {r.lang_pred for r in langid.identify_languages(odd_docs, no_docs).collect()} == {"und"}
    assert langid.drop_undetermined(no_docs).count() == 0
    kept = langid.drop_undetermined(odd_docs)
    assert kept.columns == odd_docs.columns
    dropped = {r.text for r in odd_docs.collect()} - {r.text for r in kept.collect()}
    assert dropped == {None, "", "   \n\t ", "1234 5678 !!! ???", "| - | - |\n| - | - |\n"}


def test_undetermined_texts_are_dropped_and_others_labelled(spark):
    rng = random.Random(15)
    rows = [(i, made_up_text(rng, lang), lang if i < 80 else None) for i, lang in enumerate(["en", "de"] * 50)]
    docs = spark.createDataFrame(rows + [(900, "12 !", None), (901, None, "en")], "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang for r in langid.drop_undetermined(docs).collect()}
    assert got == {i: ["en", "de"][i % 2] for i in range(100)}
    bare = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {(r.doc_id, r.lang) for r in langid.drop_undetermined(bare).collect()} == {(i, None) for i in range(100)}


def test_wrong_labels_are_put_right(spark, monkeypatch):
    monkeypatch.setattr(langid, "SAMPLE_BYTES", 4096)  # so that most texts aren't learnt from
    rng = random.Random(17)
    rows = [(i, made_up_text(rng, lang), "en" if i % 25 == 1 else lang) for i, lang in enumerate(["en", "de"] * 200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    right = sum(r.lang == ["en", "de"][r.doc_id % 2] for r in langid.drop_undetermined(docs).collect())
    assert right > 395 > sum(lang == ["en", "de"][i % 2] for i, _, lang in rows)


# --- counts and rules ----------------------------------------------------------

def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again))


def test_counts_equal_plain_ones(odd_docs):
    got = odd_docs.select("text", textstats.counts_column().alias("c")).collect()
    assert got and all(tuple(r.c)[:5] == plain_counts(r.text) for r in got)
    rng = random.Random(8)
    for _ in range(200):
        text = "".join(rng.choices(["a", "b", " ", " ", "\n", "é", "#", "a b c"], k=rng.randrange(40)))
        assert textstats.text_counts(text.encode())[:5] == plain_counts(text)


def test_rules_find_the_bad_texts_without_labels(spark):
    rng = random.Random(9)
    good = [". ".join(" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(9)) for _ in range(12)) for _ in range(300)]
    bad = [re.sub(" ", " ||| ### ", t) for t in good[:40]]
    docs = spark.createDataFrame(list(enumerate(good[40:] + bad + [None, "", "few words"])), "doc_id long, text string")
    got = {r.doc_id: (r.kept, r.base_failed) for r in weak_rules.quality_verdicts(docs).collect()}
    assert all(got[i] == (True, False) for i in range(260))
    assert all(got[i] == (False, False) for i in range(260, 300))
    assert all(got[i] == (False, True) for i in range(300, 303))
    assert weak_rules.quality_verdicts(docs.limit(0)).count() == 0


def test_low_variety_counts_at_any_length(spark):
    counts = spark.createDataFrame([(n, n * 6, 0, 0, 0, d, n * 6, 0, n // 10, 9) for n, d in (
        (100, 8), (100, 70), (5000, 40), (5000, 1500), (50000, 60), (50000, 5000))], ", ".join(f"{f} long" for f in textstats.FIELDS))
    assert [r[0] for r in counts.select(weak_rules.votes()["variety"]).collect()] == [-1, 1] * 3


def test_accuracies_are_recovered_from_votes():
    rng = np.random.default_rng(3)
    truth = rng.random(20000) < .7
    right = np.array([.95, .9, .8, .75, .6])
    votes = np.where(rng.random((20000, 5)) < right, 1, -1) * np.where(truth, 1, -1)[:, None]
    patterns, times = np.unique(votes, axis=0, return_counts=True)
    prior, adds = weak_rules.estimate(patterns, times)
    assert abs(prior - np.log(.7 / .3)) < .2
    assert np.allclose(adds[:, 2], np.log(right / (1 - right)), atol=.3)


# --- classifier ----------------------------------------------------------------

def test_classifier_on_held_out_texts(spark):
    rng = random.Random(10)
    rows = [(i, made_up_text(rng, "en") if i % 3 else "BUY!! " * rng.randrange(20, 60), None, None, 100) for i in range(240)]
    docs = spark.createDataFrame(rows + [(900, None, None, None, None), (901, "", None, None, -5)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    labels = docs.where("doc_id < 120").selectExpr("doc_id", "IF(doc_id % 3 = 0, 0, 1) AS quality")
    got = {r.doc_id: r.score for r in classifier.score_quality(docs, labels).collect()}
    assert len(got) == 242 and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[i] >= .5) == bool(i % 3) for i in range(120, 240)]) > .95


def test_classifier_without_both_classes(spark, odd_docs, no_docs):
    one = spark.createDataFrame([(0, 1), (1, 1), (2, None), (3, 7)], "doc_id long, quality int")
    assert {r.score for r in classifier.score_quality(odd_docs, one).collect()} == {1.0}
    assert {r.score for r in classifier.score_quality(odd_docs, one.limit(0)).collect()} == {.5}
    assert classifier.score_quality(no_docs, one).count() == 0


# --- licenses --------------------------------------------------------------------

def test_license_lines_equal_plain_containment(spark):
    rng = random.Random(11)
    vocabulary = sorted({w for n in licenses.NOTICES for w in n.split()}) + ["lorem", "ipsum"]
    texts = ["\n".join(" ".join(rng.sample(n.split(), k=max(1, len(n.split()) - rng.randrange(4)))
                                + rng.choices(vocabulary, k=rng.randrange(5)))
                       for n in rng.choices(list(licenses.NOTICES), k=rng.randrange(3))) for _ in range(200)]
    texts += [None, "", "Released under the MIT-License.", "the mit\nLICENSE, and MIT license"]
    got = {r.doc_id: r for r in licenses.scan_licenses(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
        places = [(k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(words))
                  if words[k:k + len(phrase.split())] == phrase.split()]
        labels = {label for _, label in places}
        lines = [re.findall(r"[0-9a-z\x80-\U0010ffff]+", line.lower()) for line in (text or "").split("\n")]
        reach = max(len(n.split()) for n in licenses.NOTICES)
        for block in lines + [line + sum(lines[k + 1:], [])[:reach] for k, line in enumerate(lines)]:
            held = set(block)
            found = [(len(held & s) / len(s), len(s), label, held & s) for n, (label, telling) in licenses.NOTICES.items()
                     if len(held & (s := set(n.split()))) >= licenses.CONTAINMENT * len(s) - 1e-9
                     and f" {telling} " in f" {' '.join(block)} "]
            labels |= {a[2] for a in found if not any(b[:3] > a[:3] and a[3] <= b[3] for b in found)}
        at = [k for k, _ in places]
        assert (got[i].n_words, got[i].n_base, got[i].first_word, got[i].last_word) == (
            len(words), len(at), min(at, default=None), max(at, default=None))
        assert got[i].labels == ",".join(sorted(labels))


def labels_of(spark, *texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [(r.labels, r.score) for r in licenses.scan_licenses(docs).orderBy("doc_id").collect()]


def test_reserved_rights(spark):
    assert labels_of(spark, "Some text\nAll rights reserved.", "all rights") == [("all-rights-reserved", 1), ("", 0)]


def test_notices_wrapped_over_lines(spark):
    wrapped = ("Redistribution and use in source and binary forms, with or without\n"
               "modification, are permitted provided that the following conditions are met:")
    assert labels_of(spark, f"Copyright\n\n{wrapped}", "# " + wrapped.replace(" ", "\n# ")) == [("bsd", 1)] * 2


def test_several_notices_in_a_line(spark):
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted."
    assert labels_of(spark, f"Licensed under CC BY 4.0. {bsd}", "Licensed under CC BY-NC 4.0.") == [
        ("bsd,cc-by", 1), ("cc-by-nc", 1)]


def test_other_licenses_are_not_taken_for_known_ones(spark):
    texts = {"Released under the Apache License.": "apache", "Released under the GPL license.": "",
             "Licensed under CC BY-ND 4.0": "", "Licensed under CC BY-NC-SA 4.0": "", "Licensed under CC BY-SA 4.0": "cc-by-sa",
             "Seats are reserved for all members with voting rights.": "", "Released under the MIT licence, see below.": "mit"}
    assert [labels for labels, _ in labels_of(spark, *texts)] == list(texts.values())


def test_licenses_of_rows_without_an_id_of_their_own(spark):
    rows = [(None, "Licensed under CC BY 4.0"), (None, "nothing"), (None, None), (1, "Licensed under CC BY-SA 4.0"), (1, "nothing"),
            (2, "All rights reserved"), (2, "All rights reserved")]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.labels) for r in got) == [
        (0, ""), (0, ""), (0, "cc-by"), (1, ""), (1, "cc-by-sa"), *[(2, "all-rights-reserved")] * 2]


def test_licenses_of_odd_documents(odd_docs, no_docs):
    assert {r.labels for r in licenses.scan_licenses(odd_docs).collect()} == {""}
    assert licenses.scan_licenses(no_docs).count() == 0


# --- personal data ---------------------------------------------------------------

#: The patterns as they are meant, without the measures against repeated attempts.
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}",
         "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}


def luhn(digits):
    return sum(int(d) if k % 2 == 0 else int("0246813579"[int(d)]) for k, d in enumerate(reversed(digits))) % 10 == 0


def plain_identifiers(text):
    valid = {"email": lambda v, d: True, "ip": lambda v, d: all(int(x) < 256 for x in v.split(".")),
             "card": lambda v, d: 12 <= len(d) <= 19 and luhn(d), "phone": lambda v, d: 9 <= len(d) <= 15}
    found = [(m.start(), k, m.end(), kind) for k, (kind, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text or "")
             if valid[kind](m.group(), re.sub("[^0-9]", "", m.group()))]
    return ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found))


def test_identifiers_equal_plain_search(spark):
    # Made-up addresses and numbers, and mixtures of their parts.
    parts = ["a.b", "@", "x-y", ".", "..", "com", " ", "10", "255", "256", "+1", "(555)", "4111 1111 1111 1111",
             "4111-1111-1111-1112", "-", "é", "😀", "_", "+"]
    rng = random.Random(12)
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(600)] + ["1" * 30000, "a." * 20000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = privacy.identifiers(docs).select("text", privacy.written(F.col("found")).alias("s")).collect()
    assert len(got) == len(texts) and all(r.s == plain_identifiers(r.text) for r in got)


def test_texts_full_of_numbers(spark):
    # Made-up numbers and addresses; work that grows with the square of their number would take hours.
    texts = ["\n".join(str(n) for n in range(200_000)), "é😀 " + " x ".join(f"+1 555 {n:07d} u{n}@site.example" for n in range(40_000)),
             "4111111111111111 5500005555555559, " * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.s for r in privacy.identifiers(docs).select("doc_id", privacy.written(F.col("found")).alias("s")).collect()}
    assert all(got[i] == plain_identifiers(text) for i, text in enumerate(texts))
    clean = {r.doc_id: r.text for r in privacy.redact_documents(docs).collect()}
    assert clean == {0: texts[0], 1: "é😀 " + " x ".join(["[phone] [email]"] * 40_000), 2: "[card] [card], " * 5000}


def test_terms_that_reveal_an_identifier(spark):
    # Made-up people: Quimby is always near one address, the other words are everywhere.
    rng = random.Random(13)
    filler = lambda: made_up_text(rng, "en", 20)
    rows = [f"{filler()} write to Quimby at jq@site.example {filler()} and Quimby answers" for _ in range(5)]
    rows += [filler() + " info@other.example" for _ in range(40)] + [filler() for _ in range(200)]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(rows)], "doc_id long, text string, n_chars long")
    clean = {r.doc_id: r for r in privacy.redact_documents(docs).collect()}
    assert all("quimby" not in clean[i].text.lower() and "[email]" in clean[i].text for i in range(5))
    assert all(clean[i].text == rows[i] for i in range(45, 245))
    assert all(clean[i].text == rows[i].replace("info@other.example", "[email]") for i in range(5, 45))
    assert all(len(r.text) == r.n_chars for r in clean.values())


def test_terms_far_from_the_identifier_reveal_it(spark):
    # Made-up letters: the name is in the greeting, the address in the signature.
    rng = random.Random(14)
    filler = lambda: made_up_text(rng, "en", 60)
    rows = [f"Dear Quimby, {filler()} jq@site.example" for _ in range(4)] + [f"jq@site.example Quimby {filler()}"]
    rows += [f"Dear Zebedee, {filler()} zz@site.example"] * 5 + [filler() for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in privacy.redact_documents(docs).collect()}
    assert all("Quimby" not in clean[i] and "[email]" in clean[i] for i in range(5))
    assert all(clean[i] == rows[i].replace("zz@site.example", "[email]") for i in range(5, 10))  # copies of one text
    assert all(clean[i] == rows[i] for i in range(10, 210))


def test_numbers_side_by_side_are_redacted(spark):
    # Made-up card and phone numbers.
    rows = [(0, "pay 4111111111111111 5500005555555559 now"), (1, "call +1 (555) 123-4567 4111111111111111 today"),
            (2, "codes 1111111111111111 2222222222222222"), (3, "one 4111 1111 1111 1111 only")]
    got = {r.doc_id: r.text for r in privacy.redact_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {0: "pay [card] [card] now", 1: "call [phone] [card] today", 2: rows[2][1], 3: "one [card] only"}


def test_rows_without_id_are_redacted(spark):
    # Made-up addresses and numbers.
    rows = [(None, "write to jq@site.example"), (None, "pay 4111111111111111 now"), (None, None), (None, "nothing"),
            (1, "call +1 (555) 123-4567"), (1, "mail zz@site.example")]
    got = [r.text for r in privacy.redact_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(map(str, got)) == ["None", "call [phone]", "mail [email]", "nothing", "pay [card] now", "write to [email]"]


def test_redaction_of_odd_documents(odd_docs, no_docs):
    redacted = privacy.redact_documents(odd_docs)
    assert redacted.columns == odd_docs.columns
    key = lambda r: (r.doc_id, r.text or "")
    assert sorted(redacted.collect(), key=key) == sorted(odd_docs.collect(), key=key)
    assert privacy.redact_documents(no_docs).count() == 0


# --- mixing ------------------------------------------------------------------------

def test_sources_meet_their_weights(spark):
    docs = spark.range(40000).selectExpr("id AS doc_id", "CASE WHEN id % 10 < 7 THEN 'a' WHEN id % 10 < 9 THEN 'b' END AS source",
                                         "1 AS sub", "2 AS weight")
    mixed = mixing.mix_sources(docs, {"a": .3, "b": .6}, total=20000)
    assert mixed.columns == docs.columns
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    for source, wanted in (("a", 6000), ("b", 12000), (None, 2000)):
        assert abs(counts[source] - wanted) < 5 * wanted ** .5
    assert mixed.collect() == mixing.mix_sources(docs, {"a": .3, "b": .6}, total=20000).collect()
    with pytest.raises(ValueError, match="sum to 1"):
        mixing.mix_sources(docs, {"a": .7, "b": .6})


def test_documents_without_id_are_drawn_apart(spark):
    docs = spark.range(4000).selectExpr("CAST(NULL AS long) AS doc_id", "string(id) AS text", "IF(id % 4 = 0, 'a', 'b') AS source")
    counts = {r.source: r["count"] for r in mixing.mix_sources(docs, {"a": .5, "b": .5}).groupBy("source").count().collect()}
    assert all(abs(counts[s] - 2000) < 250 for s in "ab")


def test_poisson_counts(spark):
    draws = spark.range(20000).select(F.size(F.filter(
        mixing.poisson_thresholds(F.lit(1.7)), lambda p: p <= mixing.uniform("id", seed=1))).alias("k"))
    seen = Counter(r.k for r in draws.collect())
    for k in range(6):
        expected = 20000 * np.exp(-1.7) * 1.7 ** k / np.prod(np.arange(1, k + 1))
        assert abs(seen[k] - expected) < 5 * expected ** .5


def test_mixing_odd_documents(odd_docs, no_docs):
    assert set(map(str, mixing.mix_sources(odd_docs).collect())) <= set(map(str, odd_docs.collect()))
    assert mixing.mix_sources(no_docs).count() == 0


# --- pieces ------------------------------------------------------------------------

@pytest.mark.parametrize("chunk", [40, 1 << 15])
def test_pieces_equal_the_library(odd_docs, no_docs, model, chunk):
    library = pieces.encoder(model).library
    encoded = pieces.encode_documents(odd_docs, model, chunk)
    rows = encoded.select("text", "pieces", pieces.text_column(F.col("pieces"), model).alias("back")).collect()
    assert len(rows) == odd_docs.count() and encoded.columns == [*odd_docs.columns, "pieces"]
    for r in rows:
        assert r.pieces == (None if r.text is None else library.encode(r.text))
        assert r.back == (r.text and r.text.replace("▁", " "))
    assert pieces.encode_documents(no_docs, model, chunk).count() == 0
    checked = pieces.encode_documents(odd_docs, model, chunk, check=True)
    assert sorted(map(str, checked.drop("round_trip").collect())) == sorted(map(str, encoded.collect()))
    assert {r.round_trip for r in checked.collect()} == {True}


def test_transfer_matrices_combine_associatively(model):
    encoder = pieces.encoder(model)
    text, reach = " internationalisation  of uninterruptedlylongwords" * 3, encoder.longest
    matrices = [encoder.transfer(text[max(0, a - reach):a + 20 + reach], min(a, reach), min(a, reach) + min(20, len(text) - a))
                for a in range(0, len(text), 20)]
    a, b, c = matrices[:3]
    assert np.array_equal(pieces.combine(pieces.combine(a, b), c), pieces.combine(a, pieces.combine(b, c)))
    assert len(pieces.settle(matrices)) == len(matrices) + 1
