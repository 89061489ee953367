"""Text operators against brute-force versions, on small invented rows with nulls, repeats and clashing columns."""

import hashlib
import io
import os
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sheetwise.llm import decontaminate, language, licenses, lines, pieces, quality, records, secret_scan, simhash, sketches

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, labels string, pieces string"


def table(spark, texts, start=1):
    """Rows with ids from ``start`` and columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts, start)], SCHEMA)


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_license_names_and_notices(spark):
    texts = ["Released under the MIT License. The mit-license!", "general public general public license", None, "",
             "Permission is hereby granted, free of charge, to any person getting a copy of this software and associated "
             "documentation files", "Apache\nLicense, MIT Licensed", "ÉMIT license"]
    got = by_id(licenses.scan_licenses(table(spark, texts)))
    assert [got[i]["n_words"] for i in range(1, 8)] == [len(words(t)) for t in texts]
    assert [got[i]["n_base"] for i in range(1, 8)] == [2, 1, 0, 0, 0, 1, 0]
    assert (got[1]["first_word"], got[1]["last_word"], got[2]["first_word"]) == (3, 6, 2)
    assert [got[i]["labels"] for i in range(1, 8)] == ["mit", "gpl", "", "", "mit", "apache", ""]
    assert got[5]["base_labels"] == "" and 0.8 <= got[5]["score"] < 1
    assert licenses.scan_licenses(table(spark, [])).count() == 0


def test_secrets_are_placed_in_code_points_and_scanned_once(spark):
    # Invented credentials.
    texts = ["😀 password = abcdefgh1 é", "token: short", "AKIA" + "A1B2" * 4, "f" * 40, None, "token: short"]
    docs = table(spark, texts)
    got = by_id(secret_scan.scan_secrets(docs))
    assert [got[i]["spans"] for i in range(1, 7)] == ["assign:2:22", "", "access:0:20", "hex:0:40", "", ""]
    assert got[1]["base_sha256"] == hashlib.sha256(b"assign:2:22").hexdigest()
    ledger = secret_scan.scan_unseen(docs)
    assert ledger.count() == 5
    assert secret_scan.scan_unseen(docs, ledger).count() == 0
    raised = (secret_scan.RULES[0]._replace(version=2), *secret_scan.RULES[1:])
    assert {tuple(r["rules"]) for r in secret_scan.scan_unseen(docs, ledger, raised).collect()} == {("assign@2",)}


@pytest.mark.parametrize("block_bytes", [8 << 20, 60])
def test_benchmark_windows_match_brute_force(spark, block_bytes):
    rng = random.Random(1)
    items = [" ".join(rng.choices("ab cd ef gh é ij9".split(), k=n)) for n in (3, 7, 12, 5)] + ["one", None, "..."]
    texts = [" ".join(rng.choices("Ab, cd ef gh. é ij9 one two".split(), k=n)) for n in (0, 4, 90, 300)] + [None, items[2]]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = table(spark, texts)
    got = by_id(decontaminate.find_benchmark_passages(docs, benchmark, window=4, block_bytes=block_bytes))
    for i, text in enumerate(texts, 1):
        own, hit, found = words(text), set(), set()
        for item, item_text in enumerate(items):
            w = words(item_text)
            for window in {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else ():
                for k in range(len(own) - len(window) + 1):
                    if tuple(own[k:k + len(window)]) == window:
                        hit.update(range(k, k + len(window)))
                        found.add(str(item))
        assert (got[i]["n_words"], got[i]["hit_words"], got[i]["items"]) == (len(own), sorted(hit), sorted(found))
    clean = decontaminate.drop_contaminated(docs, benchmark, window=4, block_bytes=block_bytes)
    assert {r["doc_id"] for r in clean.collect()} == {i for i, r in got.items() if not r["items"]}
    assert clean.columns == docs.columns


def test_simhash_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SIDE", 5)
    rng = random.Random(2)
    base = [rng.choice("lorem ipsum dolor sit amet elit sed do".split()) + str(rng.randrange(40)) for _ in range(150)]
    texts = [None, "", "One two", "one  TWO", " ".join(base)]
    for _ in range(60):
        edited = base.copy()
        edited[rng.randrange(150)] = "changed"
        texts.append(" ".join(edited))
    prints = [simhash.fingerprint(t.encode() if t is not None else None) for t in texts]
    joined = " ".join(base[:3]).encode()
    assert simhash.fingerprint(joined) == xxhash.xxh64_intdigest(joined, 42)
    root = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(len(texts)):
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
    got = by_id(simhash.near_duplicates(table(spark, texts)))
    assert [got[i + 1]["component_id"] - 1 for i in range(len(texts))] == root
    assert [int(got[i + 1]["fingerprint"], 16) for i in range(len(texts))] == prints
    kept = simhash.keep_one(table(spark, texts))
    assert {r["doc_id"] - 1 for r in kept.collect()} == set(root)
    assert simhash.near_duplicates(table(spark, [])).count() == 0


def test_different_texts_stay_though_they_share_an_id_or_have_none(spark):
    rows = [(None, "red apples fall"), (None, "ships sail north"), (None, "ships sail north"), (7, "old bells ring"),
            (7, "snow melts early"), (8, "snow melts early"), (None, "old bells ring"), (None, None)]
    kept = simhash.keep_one(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted({*rows} - {(8, rows[5][1]), (None, rows[6][1])}, key=str)


def test_languages_are_told_apart(spark):
    rng = random.Random(3)
    syllables = {"a": "ka lo mi ter".split(), "b": "éz shu wra plo".split()}
    make = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(30))
    rows = [(i, make("ab"[i % 2]), "ab"[i % 2]) for i in range(40)] + [(90, None, "a"), (91, "x", None)]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = [make("a"), make("b").upper(), None, "123 !", ""]
    got = by_id(language.identify(table(spark, texts), model))
    assert [got[i]["lang_pred"] for i in range(1, 6)] == ["a", "b", "und", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in got.values())
    nothing = language.fit(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r["lang_pred"] for r in language.identify(table(spark, texts), nothing).collect()} == {"und"}


def test_phrase_count_is_greedy():
    moves = language._automaton([2, 3, 2, 4])
    model = language.Model(["x"], np.array([[c, language.NONE] for c in [0] * 97 + [2, 3, 4]], np.uint8), [moves], np.ones(1))
    # "aba" and "ac" are the longest stretches of "abaac" that occur in "abac".
    assert language.phrase_counts(model, ["abaac"])[0][0, 0] == 1


def test_quality_on_held_out_texts(spark):
    rng = random.Random(4)
    good = lambda: " ".join(rng.choices("the cat sat. on a mat, and slept".split(), k=40))
    bad = lambda: " ".join(rng.choices("BUY!! NOW!! $$$ free### WIN!!".split(), k=40))
    texts = [bad() if i % 3 == 0 else good() for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(150)] + [(150, None)], "doc_id long, quality int")
    docs = table(spark, texts + [None, ""], start=0)
    scored = by_id(docs.select("doc_id", quality.quality_score(docs, quality.fit(docs, labels)).alias("score")))
    assert all((scored[i]["score"] >= 0.3) == (i % 3 != 0) for i in range(150, 200))
    assert scored[200]["score"] == scored[201]["score"]
    flat = quality.fit(docs, labels.filter("quality = 1"))
    assert docs.select(quality.quality_score(docs, flat).alias("s")).filter("s < 0.9").count() == 0


def test_repeated_passages_stay_once(spark):
    rng = random.Random(5)
    line = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    passage, block = line(60), "\n".join(line(8) for _ in range(40))
    texts = [f"{line(9)}\n{passage}\n{line(5)}", f"{line(4)}\n{passage}", None, "", f"{line(5)}\n{block}\n{line(5)}",
             f"{line(7)}\n{line(6)}\n{block}", passage, line(70)]
    docs = table(spark, texts)
    got = by_id(lines.remove_repeated_passages(docs.unionAll(docs.filter("doc_id = 8"))))
    assert lines.remove_repeated_passages(docs).columns == docs.columns
    assert [got[i]["text"] for i in (1, 3, 4, 5, 7, 8)] == [texts[0], None, "", texts[4], "", texts[7]]
    assert got[2]["text"] == texts[1].split("\n")[0] + "\n" or got[2]["text"] == texts[1].split("\n")[0]
    assert not any(part in got[6]["text"] for part in block.split("\n"))
    assert all(line in got[6]["text"] for line in texts[5].split("\n")[:2])


def test_passages_of_a_few_short_lines_go_whatever_surrounds_them(spark):
    rng = random.Random(7)
    line = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    texts, kept = [], []
    for count in (2, 3, 4, 6) * 5:
        shared = "\n".join([line(26), *[line(rng.randrange(1, 30)) for _ in range(count - 2)], line(26)])
        for _ in range(2):
            head, tail = "\n".join(line(7) for _ in range(rng.randrange(1, 5))), line(rng.randrange(1, 9))
            texts.append(f"{head}\n{shared}\n\n{tail}")
            kept.append(f"{head}\n{tail}" if len(texts) % 2 == 0 else texts[-1])
    got = by_id(lines.remove_repeated_passages(table(spark, texts)))
    assert [got[i]["text"] for i in range(1, len(texts) + 1)] == kept


def test_a_text_of_one_line_over_and_over_keeps_one_passage(spark):
    got = by_id(lines.remove_repeated_passages(table(spark, ["\n\n" + "again\n" * 100, "\n" + "again\n" * 20 + " \n"])))
    assert (got[1]["text"], got[2]["text"]) == ("\n\n" + "again\n" * 10, "")


def test_pieces_decode_losslessly_and_follow_the_model(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["The cat sat, internationally.\nÜber 北京 😀", "", None, "a▁b  c ", "x" * 5000, "unbelievable misunderstanding " * 9]
    docs = table(spark, texts)
    got = by_id(pieces.decode(pieces.encode(docs, model, dropout=0.3), model))
    assert [got[i]["decoded"] for i in range(1, 7)] == texts
    assert by_id(pieces.encode(docs, model, dropout=0.3, with_decoded=True)) == got
    plain = by_id(pieces.encode(docs, model, dropout=0))
    own = sentencepiece.SentencePieceProcessor(model_file=model)
    assert [plain[i]["pieces"] for i in (1, 6)] == [own.encode(texts[0]), own.encode(texts[5].rstrip()) + own.encode("x ")[-1:]]
    assert plain[6]["pieces"] != got[6]["pieces"]
    other = by_id(pieces.encode(docs, model, dropout=0.3, seed=1))
    assert other[6]["pieces"] != got[6]["pieces"]


def test_both_ways_of_merging_agree():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        codec = pieces.Codec(file.read(), 0.2)
    some = [" " + w for w in "the internationalisation of misunderstandings, über-naïve tokens... and ccccccc".split()]
    draws = np.arange(len(some), dtype=np.uint64)
    for given, skipped in ((None, [()] * len(some)), (draws, [codec.skips(draws[i:i + 1]) for i in range(len(some))])):
        flat, sizes, turns = codec.merge_short(some, given)
        parts = [p.tolist() for p in np.split(flat, np.cumsum(sizes)[:-1])]
        assert list(zip(parts, turns)) == [codec.merge(w, s) for w, s in zip(some, skipped)]


def test_each_occurrence_of_a_word_is_cut_on_its_own(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    own = sentencepiece.SentencePieceProcessor(model_file=model)
    long = "misunderstanding" * 4
    docs = table(spark, [" ".join(["internationalisation"] * 300 + [long] * 20)] * 2)

    def cuts(seed):
        out = []
        for row in pieces.encode(docs, model, dropout=0.2, seed=seed).orderBy("doc_id").collect():
            marked = "".join("|" + own.id_to_piece(i) for i in row["pieces"])
            out.append(marked.split("|▁")[1:])
        return out

    first, second = cuts(0)
    assert len(set(first[:300])) > 20 and len(set(first[300:])) > 5 and first != second
    assert not {tuple(x) for x in cuts(1)} & {tuple(first), tuple(second)}
    assert cuts(0) == [first, second]


def test_merges_are_skipped_as_often_as_asked():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        codec = pieces.Codec(file.read(), 0.3)
    found, _ = codec.encode([" ".join(["the"] * 20_000)], np.array([7], np.uint64))
    whole, rng = codec.merge(" the")[0], random.Random(8)
    expected = sum(codec.merge(" the", [i for i in range(20) if rng.random() < 0.3])[0] == whole for _ in range(20_000))
    assert abs(np.count_nonzero(found == whole[0]) - expected) < 500


def test_token_records_round_trip(spark, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Hello, World. It's 42!!.", None, "", "naïve ÉCOLE \t北京 a.b, c", "<|endoftext|> <|ENDOFTEXT|>", "x" * 3000]
    folder = str(tmp_path / "tokens")
    records.write_records(table(spark, texts), folder, file, 1)
    got, own, before = {r["id"]: r for r in records.read_records(spark, folder).collect()}, Tokenizer.from_file(file), 0
    for i, text in enumerate(texts, 1):
        ids = own.encode(text or "", add_special_tokens=False).ids + [1]
        assert (got[i]["start"], np.frombuffer(got[i]["tokens"], "<u4").tolist()) == (before, ids)
        before += len(ids)
    index = spark.read.parquet(f"{folder}/index").filter("id = 4").first()
    with open(f"{folder}/records/{index['file']}", "rb") as stream:
        data = stream.read()[index["offset"]:index["offset"] + index["length"]]
    assert records.SUM.unpack(data[-4:])[0] == records.masked(data[12:-4])
    with pytest.raises(ValueError):
        list(records.unframe(io.BytesIO(data[:20] + b"!" + data[21:])))


def test_sketches_estimate_containment(spark):
    rng = random.Random(6)
    long = "".join(rng.choices("abcdefgh ", k=20_000))
    part, other = long[3000:6000], "".join(rng.choices("abcdefgh ", k=3000))
    assert sketches.containment(sketches.sketch(part), sketches.sketch(long)) > 0.9
    assert sketches.containment(sketches.sketch(other), sketches.sketch(long)) < 0.1
    both = np.union1d(sketches.sketch(part), sketches.sketch(other))
    assert set(both) <= set(sketches.sketch(part + other))
    rows = by_id(sketches.add_sketches(table(spark, [None, "", "ab", long])))
    assert rows[1]["sketch"] == rows[2]["sketch"] != rows[3]["sketch"]


def test_folds_use_the_id_as_text(spark):
    rows = spark.range(20).withColumn("f", language.fold(F.col("id"), 4))
    assert all(r["f"] == zlib.crc32(str(r["id"]).encode()) % 4 for r in rows.collect())


def test_languages_in_rare_scripts_are_told_apart(spark):
    rng = random.Random(4)
    scripts = {"latin": 0x61, "greek": 0x3B1, "cyrillic": 0x430, "armenian": 0x561, "georgian": 0x10D0, "thai": 0xE01}
    vocabularies = {lang: ["".join(chr(first + rng.randrange(24)) for _ in range(rng.randrange(2, 7))) for _ in range(60)]
                    for lang, first in scripts.items()}
    # Two languages that share one of the rarer scripts.
    vocabularies["thai 2"] = ["".join(chr(0xE01 + rng.randrange(24)) for _ in range(rng.randrange(2, 7))) for _ in range(60)]
    write = lambda lang: " ".join(rng.choices(vocabularies[lang], k=80))
    rows = [(i, "  " * 3000 * (i % 2) + write(lang), lang) for i, lang in enumerate([*vocabularies] * 12)]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"), texts_per_lang=12)
    held_out = [*vocabularies] * 3
    got = by_id(language.identify(table(spark, [write(lang) for lang in held_out]), model))
    assert [got[i]["lang_pred"] for i in range(1, len(held_out) + 1)] == held_out


def test_chunks_end_at_the_same_lines_wherever_a_run_stands():
    rng = random.Random(5)
    shared = [f"{rng.random()} shared line number {i}" for i in range(200)]

    def cut(before):
        text = "\n".join(before + shared)
        spans, at = [], 0
        for line in text.split("\n"):
            spans.append((at, at + len(line), len(line.split())))
            at += len(line) + 1
        return {text[a:b] for a, b in lines.chunks(text, spans)}

    one, other = cut([]), cut([f"{rng.random()} only here {i}" for i in range(37)])
    assert len(one) > 10 and len(one - other) <= 1


def test_a_second_scan_reads_only_what_the_ledger_lacks(spark, tmp_path):
    # Invented credentials.
    docs = table(spark, ["password = abcdefgh1", None, "token: zyxwvuts9", "password = abcdefgh1"])
    path = str(tmp_path / "ledger")
    first = sorted(secret_scan.scan_with_ledger(docs.limit(2), path).collect())
    assert first == sorted(secret_scan.scan_secrets(docs.limit(2)).collect())
    assert sorted(secret_scan.scan_with_ledger(docs, path).collect()) == sorted(secret_scan.scan_secrets(docs).collect())
    ledger = spark.read.parquet(path)
    assert ledger.count() == ledger.select("blob_id").distinct().count() == 3


def test_compared_texts_return_sketches_that_can_be_compared_again(spark):
    rng = random.Random(6)
    long = " ".join(str(rng.random()) for _ in range(400))
    rows = table(spark, [long, "", None]).withColumn("other", F.lit(long[:3000]))
    got = by_id(sketches.compare_texts(rows, "text", ["other"]))
    assert np.array_equal(np.array(got[1]["sketch"], np.int64).view(np.uint64), sketches.sketch(long))
    assert got[1]["other_containment"] == sketches.containment(sketches.sketch(long), sketches.sketch(long[:3000])) > 0.9
    assert got[2]["fingerprint"] == got[3]["fingerprint"] and got[2]["sketch"] == got[3]["sketch"]
