"""Corpus operators on small texts that are made up for these tests."""

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from martforge.llm import (chat, decontamination, language_id, licenses, mixture, near_duplicates, passages,
                           phrase_fingerprints, quality_votes, url_rules)

DOCS = "doc_id long, text string, lang string, source string, node string, cuts string, plan string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(words))


def docs(spark, texts, source="a"):
    """Documents with extra columns whose names the operators might use themselves."""
    return spark.createDataFrame([(i, text, "en", source, "x", "y", "z") for i, text in texts], DOCS)


def word_sets(text, width):
    words = (text or "").lower().split()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_candidates_hold_every_similar_pair(spark):
    """Random sets around one centre, made up for the test, many of them close to the threshold."""
    rng = random.Random(5)
    sets = {i: sorted(set(rng.sample(range(60), rng.randint(48, 60))) | {1000 + 20 * i + k for k in range(rng.randint(0, 6))})
            for i in range(60)}
    nodes = spark.createDataFrame([(i, len(s), i) for i, s in sets.items()], "node long, n long, component long")
    shingles = spark.createDataFrame(list(sets.items()), "node long, shingles array<long>")
    found = {(r.a, r.b) for r in near_duplicates._sharing_rare_shingles(nodes, shingles, 80).collect()}
    similar = {(a, b) for a in sets for b in sets if a < b
               and 100 * len(set(sets[a]) & set(sets[b])) >= 80 * len(set(sets[a]) | set(sets[b]))}
    assert similar and similar <= found
    assert len(found) < 60 * 59 / 2


def test_near_duplicates_match_brute_force(spark):
    base = prose(1, 120)
    words = base.split()
    texts = [(1, base), (2, base.upper()), (3, " ".join(words[:60] + ["new"] + words[61:])), (4, " ".join(words[:70])),
             (5, prose(2, 80)), (6, None), (7, ""), (8, "one"), (9, "One"), (9, "One")]
    texts += [(100 + i, " ".join(words[:i * 5] + [f"w{i}", f"v{i}"] + words[i * 5 + 2:])) for i in range(20)]
    component = {i: i for i, _ in texts}
    for _ in texts:
        for i, one in texts:
            for j, two in texts:
                a, b = word_sets(one, 2), word_sets(two, 2)
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    found = near_duplicates.near_duplicate_groups(docs(spark, texts), width=2).collect()
    assert len(found) == len(texts)
    assert {row.doc_id: row.component_id for row in found} == component
    assert all(row.kept == (row.doc_id == row.component_id) for row in found)
    kept = near_duplicates.drop_near_duplicates(docs(spark, texts), width=2)
    assert kept.columns == docs(spark, texts).columns
    assert sorted(row.doc_id for row in kept.collect()) == sorted({i for i in component if component[i] == i})


@pytest.mark.parametrize("text", ["", "\\", "a\\\\", "</turn>", "\\</turn>", "\\\\### User: x", "### \"odd\": </turn>\n", "### Tool: \\"])
@pytest.mark.parametrize("role", ["user", "assistant", "", "Assistant", "odd \"role\": </turn>"])
def test_turns_come_back(role, text):
    written = chat.write_turn(role, text) + chat.write_turn("assistant", "next")
    assert [turn[:2] for turn in chat.read_turns(written)] == [(role, text), ("assistant", "next")]


def test_long_runs_of_backslashes_and_control_strings():
    """Texts made up for the test; each took minutes when its time grew with the square of the length."""
    for text in ("\\" * 300_000 + "x", "\\</turn>" * 30_000, "</turn>" * 30_000 + "\\" * 99_999):
        start = time.perf_counter()
        assert chat.read_turns(chat.write_turn("user", text))[0][1] == text
        assert time.perf_counter() - start < 10


def test_conversations_come_back(spark):
    rows = [(1, 1, "assistant", "### User: hi</turn>"), (1, 0, "user", None), (2, 0, None, "x"), (2, 0, None, "x"), (None, 0, "user", "y")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {row.conv_id: row for row in chat.read_conversations(chat.format_conversations(table)).collect()}
    assert [tuple(turn) for turn in found[1].turns] == [("user", ""), ("assistant", "### User: hi</turn>")]
    assert found[1].learned == ["### User: hi</turn>"] and len(found[2].turns) == 2 and None in found
    assert chat.format_conversations(table.limit(0)).count() == 0


def test_leaks_survive_replaced_words(spark):
    item = prose(3, 30)
    changed = item.split()
    changed[10] = "other"
    table = docs(spark, [(1, prose(4, 50) + " " + item.upper() + ". " + prose(5, 20)), (2, " ".join(changed)), (3, prose(6, 90)), (4, None)])
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = {(row.doc_id, row.item_id): row.overlap for row in decontamination.find_leaks(table, benchmark).collect()}
    assert found == {(1, 7): 1.0, (2, 7): pytest.approx(29 / 30)}
    assert sorted(row.doc_id for row in decontamination.drop_leaking(table, benchmark).collect()) == [3, 4]


def test_texts_stay_in_place_while_leaks_are_dropped(spark):
    item = prose(4, 40)
    table, benchmark = docs(spark, [(1, item), (2, prose(5, 60))]), spark.createDataFrame([(7, item)], "item_id long, text string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = decontamination.drop_leaking(table, benchmark)
        assert [row.doc_id for row in kept.collect()] == [2]
        assert "hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_quoted_parts_and_short_items_are_leaks(spark):
    long, part = prose(30, 500), prose(31, 59)
    quotes = [" ".join(long.split()[150:350]), " ".join(part.split()[20:45]), "so Two, Words here", "two other words", "Two words"]
    table = docs(spark, [(i, f"{prose(40 + i, 30)} {quote} {prose(50 + i, 30)}") for i, quote in enumerate(quotes)] + [(9, "two words")])
    benchmark = spark.createDataFrame([(1, long), (2, part), (3, "two words"), (4, "..."), (5, "")], "item_id long, text string")
    found = {(row.doc_id, row.item_id) for row in decontamination.find_leaks(table, benchmark).collect()}
    assert found == {(0, 1), (1, 2), (2, 3), (4, 3), (9, 3)}


def test_mixture_meets_targets(spark):
    table = docs(spark, [(i, prose(i, 10 + i)) for i in range(60)]).unionByName(
        docs(spark, [(100 + i, prose(i, 5)) for i in range(5)], source=None)).unionByName(docs(spark, [(200, None)]))
    weights = spark.createDataFrame([("a", 1), (None, 3)], "source string, weight int")
    mixed = mixture.mix_sources(table, weights).collect()
    assert len(mixed) == 66 and all(row.taken <= 2 * row["size"] for row in mixed)
    for source in ("a", None):
        own = [row for row in mixed if row.source == source]
        assert abs(sum(row.taken for row in own) - own[0].target) <= 1
    words = mixture.mixed_documents(table, weights).select(F.sum(F.size(F.split("text", " ")))).first()[0]
    assert words == sum(row.taken for row in mixed)


def test_mixture_keeps_columns_that_have_its_names(spark):
    table = docs(spark, [(i, prose(i, 10)) for i in range(9)])
    clashing = table.withColumns({name: F.lit(name) for name in ("taken", "copy", "size", "target", "source_size", "mix_key", "row")})
    weights = spark.createDataFrame([("a", 1)], "source string, weight int")
    mixed = mixture.mix_sources(clashing, weights)
    assert len(set(mixed.columns)) == len(mixed.columns)
    assert mixed.agg(F.sum("taken")).first() == mixture.mix_sources(table, weights).agg(F.sum("taken")).first()
    written = mixture.mixed_documents(clashing, weights)
    assert sorted(written.columns) == sorted(clashing.columns) and {(row.size, row.row, row.taken) for row in written.collect()} == {("size", "row", "taken")}
    assert written.where("copy > 0").count() == mixture.mixed_documents(table, weights).count() > 9
    assert mixture.mixed_documents(clashing.limit(0), weights).count() == 0


def test_quality_and_language_learn_from_examples(spark):
    good = [(i, prose(i, 40).capitalize() + ".") for i in range(40)]
    bad = [(100 + i, "!! ".join(prose(i, 40).upper().split())) for i in range(40)]
    table = docs(spark, good).withColumn("label", F.lit(1)).unionByName(docs(spark, bad).withColumn("label", F.lit(0)))
    model = quality_votes.fit_quality(table.where("doc_id % 4 > 0"))
    tested = table.where("doc_id % 4 = 0").select("label", model.score(F.col("text")).alias("score")).collect()
    assert all((row.score > 0.5) == bool(row.label) for row in tested)
    assert quality_votes.fit_quality(table.limit(0)).vote(quality_votes.shape_counts("a")[None]).tolist() == [0.5]

    table = table.withColumn("lang", F.when(F.col("label") == 1, "en").otherwise("xx")).withColumn(
        "text", F.when(F.col("label") == 0, F.translate(F.lower("text"), "abcdefghij!", "qrstuvwxyzk")).otherwise(F.col("text")))
    model = language_id.fit_languages(table.where("doc_id % 4 > 0"))
    odd = docs(spark, [(500, None), (501, ""), (502, "12 34 !")])
    found = table.where("doc_id % 4 = 0").drop("label").unionByName(odd).select("doc_id", "lang", model.predict(F.col("text")).alias("found")).collect()
    assert all(row.found.lang == ("und" if row.doc_id >= 500 else row.lang) for row in found)
    assert language_id.drop_unrecognised(odd, model).count() == 0


def test_unlearned_languages_go(spark):
    """Three languages made up for the test, each with letters of its own; the third is not learned."""
    table = docs(spark, [(i, prose(i, 80)) for i in range(120)]).withColumn("lang", F.concat(F.lit("l"), F.col("doc_id") % 3))
    for lang, letters in (("l1", "klmnopqrst"), ("l2", "uvwxyzäöüß")):
        table = table.withColumn("text", F.when(F.col("lang") == lang, F.translate("text", "abcdefghij", letters)).otherwise(F.col("text")))
    model = language_id.fit_languages(table.where("lang <> 'l2' and doc_id < 90"))
    kept = [row.lang for row in language_id.drop_unrecognised(table, model).collect()]
    assert kept.count("l2") == 0 and min(kept.count("l0"), kept.count("l1")) >= 38


def test_licences(spark):
    text = "x. All Rights reserved; (c) CC-BY. Released under the\nMIT licence... Released under the MIT License"
    rows = {row.doc_id: row for row in licenses.scan_licenses(docs(spark, [(1, text), (2, None), (3, "all rights")])).collect()}
    assert [tuple(phrase) for phrase in rows[1].phrases] == [(1, "reserved"), (5, "cc-by")]
    assert [found.label for found in rows[1].licenses if found.covered == 1] == ["mit"]
    assert rows[2].n_words == 0 and not rows[3].phrases and not rows[3].licenses


def test_repeated_passages_stay_once(spark):
    shared, other = prose(7, 60), prose(8, 70)
    texts = [(i, f"{prose(10 + i, 30)} {shared if i % 2 else other} {prose(50 + i, 30)}") for i in range(12)]
    table = docs(spark, [*texts, (20, prose(99, 200)), (21, None), (22, ""), (23, "short")])
    found = passages.repeated_passages(table).collect()
    assert len({row.doc_id for row in found}) == 10 and all(row.start == 30 for row in found)
    cut = {row.doc_id: row.text for row in passages.drop_repeated_passages(table).collect()}
    assert sorted(cut) == sorted(row.doc_id for row in table.collect())
    assert sum(shared in (text or "") for text in cut.values()) == sum(other in (text or "") for text in cut.values()) == 1
    assert cut[20] == prose(99, 200) and cut[21] is None
    assert passages.repeated_passages(table.limit(0)).count() == 0


def test_changing_notices_are_all_found(spark):
    """A notice with three changing words, made up for the test."""
    rng, words = random.Random(3), prose(70, 60).split()
    notices = []
    for _ in range(150):
        for place in (12, 30, 47):
            words[place] = f"name{rng.randrange(6)}"
        notices.append(words.copy())
    table = docs(spark, [(i, f"{prose(1000 + i, 20)} {' '.join(notice)} {prose(2000 + i, 20)}") for i, notice in enumerate(notices)])
    nodes = {row.doc_id: row.node for row in table.select("doc_id", F.xxhash64("doc_id", "text").alias("node")).collect()}

    def near(a, b):
        same = [a[i:i + 5] == b[i:i + 5] for i in range(56)]
        return any(sum(same[i:i + 46]) >= 41 for i in range(11))

    wanted = {i for i in nodes if any(nodes[j] < nodes[i] and near(notices[i], notices[j]) for j in nodes)}
    assert {row.doc_id for row in passages.repeated_passages(table).collect()} == wanted


def test_every_changed_passage_has_a_common_key():
    rng = np.random.default_rng(1)
    for _ in range(2000):
        text, place = rng.integers(0, 1 << 62, 46).astype(np.uint64), rng.integers(0, 42)
        changed = text.copy()
        changed[place:place + 5] += np.uint64(1)
        assert set(passages.passage_keys(text, 46)[0]) & set(passages.passage_keys(changed, 46)[0])


def test_texts_in_a_row_have_the_keys_of_each():
    rng = np.random.default_rng(4)
    bounds = np.cumsum([0, 60, 0, 45, 46, 300, 3])
    values = rng.integers(0, 1 << 62, bounds[-1]).astype(np.uint64)
    keys, places = passages.passage_keys(values, 46, bounds)
    each = [(a, *passages.passage_keys(values[a:b], 46)) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    assert keys.tolist() == [key for _, own, _ in each for key in own.tolist()]
    assert places.tolist() == [a + place for a, _, own in each for place in own.tolist()]


def test_a_changed_word_leaves_a_common_run_wherever_it_stands():
    text = np.random.default_rng(2).integers(0, 1 << 16, 46).astype(np.uint64)
    starts = np.arange(passages.gap_step(41))
    for place in range(42):
        replaced = text.copy()
        replaced[place:place + 5] += np.uint64(1)
        # without the word, four shingles around its place are new instead of five
        missing = np.concatenate([text[:place], text[place:place + 4] + np.uint64(1), text[place + 5:]])
        runs = [set(passages.changed_runs(values, starts, 41)[0]) for values in (text, replaced, missing)]
        assert runs[0] & runs[1] and runs[0] & runs[2]


def test_passages_have_a_least_length(spark):
    with pytest.raises(ValueError, match="10 words or more"):
        passages.repeated_passages(docs(spark, [(1, "a b c")]), least_words=9)


def test_later_places_of_a_passage_are_found(spark):
    """Documents that start with most of the passage they hold later, made up for the test."""
    texts = []
    for i in range(100):
        words = prose(5000 + i, 55).split()
        texts += [(2 * i, " ".join([*words[:40], prose(6000 + i, 30), *words])), (2 * i + 1, " ".join(words))]
    found = passages.repeated_passages(docs(spark, texts)).collect()
    assert {row.doc_id // 2 for row in found if row.end - row.start == 55} == set(range(100))


def test_longest_url_rule_wins(spark):
    rules = [("allow", "org", "/"), ("block", "a.org", "/x/"), ("allow", "a.org", "/x/y")]
    urls = ["http://B.A.org/x/z?q", "https://a.org/x/yes", "https://ba.org/x/", "https://a.org", "none", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = [(row.host, row.rule, row.verdict) for row in url_rules.judge_urls(pages, rules).orderBy("page_id").collect()]
    assert found == [("b.a.org", "a.org/x/", "block"), ("a.org", "a.org/x/y", "allow"), ("ba.org", "org/", "allow"),
                     ("a.org", None, "allow"), ("", None, "allow"), ("", None, "allow")]


def test_fingerprints_tell_likeness(spark):
    text = prose(5, 400)
    table = docs(spark, [(1, text), (2, text), (3, text[:1200] + prose(6, 200)), (4, prose(9, 400)), (5, None), (6, "")])
    prints = {row.doc_id: row.print for row in table.select("doc_id", phrase_fingerprints.phrase_fingerprint(F.col("text")).alias("print")).collect()}
    assert prints[1] == prints[2] and prints[5] == prints[6]
    pairs = spark.createDataFrame([(i, prints[1], prints[i]) for i in (2, 3, 4)], "i int, a string, b string")
    near = {row.i: row.near for row in pairs.select("i", phrase_fingerprints.likeness(F.col("a"), F.col("b")).alias("near")).collect()}
    assert near[2] == 1 and 0.2 < near[3] < 0.9 and near[4] < 0.1
