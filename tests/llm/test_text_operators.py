"""Operators on single texts: exact round trips, rules by value, and held-out accuracy."""

import os
import random
import re
import textwrap
import time

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from starloom.llm.chat_format import ChatTokenizer, escape, read_ranks, unescape
from starloom.llm.language_id import fit_language_model, predict_language
from starloom.llm.licenses import MARKER, RULES, SENTENCES, find_licenses, known_wordings
from starloom.llm.pseudonyms import pseudonymise
from starloom.llm.secret_scan import FEATURES, SecretTagger, find_spans, fit_secret_tagger, redact, rule_spans, scan_secrets
from starloom.llm.sentencepiece_codec import MODEL_FILE, decode, encode, read_model
from starloom.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity


def test_pieces_equal_the_library_on_odd_texts(spark):
    texts = [None, "", " ", "  two  spaces ", "\ttab\nline", "▁marker ▁", "naïve ﬁ 漢字 \U0001f600", "<s> </s>", "a" * 5000]
    model = read_model()
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", encode("text", model).alias("ids"))
    got = rows.select("id", "ids", decode("ids", model).alias("back")).orderBy("id").collect()
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    expected = [library.encode(t or "", add_eos=True) for t in texts]
    assert [r.ids for r in got] == expected
    assert [r.back for r in got] == [library.decode(ids) for ids in expected]


@pytest.mark.parametrize("text", ["", "\\", "\\### a", "### </turn>\n", "\\\\</turn>: ", "\\: "])
def test_chat_turns_come_back_unchanged(text):
    # Made-up turns that hold the template's own marks.
    assert unescape(escape(text)) == text
    tokenizer = ChatTokenizer(read_ranks())
    turns = [{"role": "a: b", "text": text}, {"role": "assistant", "text": text}, {"role": "assistant", "text": "end"}]
    back = tokenizer.read_back(*tokenizer.assemble(turns))
    assert back["turns"] == turns
    assert back["loss_text"] == text + "end"


def test_rules_drop_short_values_and_keep_consumed_text():
    # Made-up credentials.
    assert rule_spans("Password = 'abcdefghijkl' token: short") == [(0, 0, 24)]
    assert rule_spans("password: secret: abcdefghijklmnop") == []
    assert rule_spans("AKIA" + "B" * 14 + " AKIA" + "B" * 13) == [(0, 1, 18)]
    assert rule_spans("é 0123456789abcdef") == [(2, 2, 18)]


def test_secrets_without_rule_are_tagged_and_redacted(spark):
    rng = random.Random(1)
    plain = lambda: " ".join("".join(rng.choices("abcdefghilmnorstu", k=rng.randrange(2, 9))) for _ in range(120))
    docs = spark.createDataFrame([(i, plain()) for i in range(300)], "doc_id bigint, text string")
    tagger = fit_secret_tagger(docs)
    # The credential is made up.
    rows = [(1, "see ghp_a8Df93kLm20sPq84Zx71Vb55Nc66Qw09Er12 there"), (2, None), (3, ""), (4, "only plain words here")]
    scanned = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("spans", scan_secrets("text", tagger))
    got = dict(scanned.select("doc_id", redact(F.col("text"), F.col("spans"))).collect())
    assert got == {1: "see [secret] there", 2: None, 3: "", 4: "only plain words here"}


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    letters = {"aa": "abcdefgh", "bb": "stuvwxyz", "cc": "äöüéèñßç"}
    text = lambda lang: " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(rng.randrange(3, 60)))
    known = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 60)]
    net = fit_language_model(spark.createDataFrame(known, "doc_id bigint, text string, lang string"))
    new = [(text(lang), lang) for lang in ["aa", "bb", "cc"] * 20] + [(None, "und"), ("", "und"), ("12 34!", "und")]
    rows = spark.createDataFrame(new, "text string, lang string").select("lang", predict_language("text", net).alias("p"))
    assert rows.filter("lang <> p.lang_pred OR p.score NOT BETWEEN 0 AND 1").count() == 0


def test_toxicity_of_unseen_texts(spark):
    rng = random.Random(3)
    plain = ["".join(rng.choices("abcdefghilmnorstu", k=rng.randrange(2, 8))) for _ in range(3000)]
    # Made-up insults.
    insults = ["zorkhead", "blimpnose", "gruntwit", "snivelpot", "quagbrain"]

    def text(toxic):
        words = rng.choices(plain, k=150)
        for at in rng.sample(range(150), 6 * toxic):
            words[at] = rng.choice(insults)
        return " ".join(words)

    labels = [int(i % 3 == 0) for i in range(900)]
    model = train_toxicity([text(label) for label in labels], labels, [1.0] * len(labels))
    rows = spark.createDataFrame([(text(i % 2), i % 2) for i in range(200)], "text string, toxic int")
    right = rows.filter((score_toxicity("text", model) >= THRESHOLD).cast("int") == F.col("toxic")).count()
    assert right >= 190
    odd = spark.createDataFrame([("",), (None,)], "text string").select(score_toxicity("text", model)).collect()
    assert odd[0][0] == odd[1][0] < THRESHOLD


def test_pseudonyms_keep_format_and_link_equal_values(spark):
    # Made-up personal data; the card number is a public test number.
    text = "ab.1@mail.example 4111111111111111 2024-02-29 10.0.0.1 +1 (555) 123-4567 31/02/2023"
    rows = spark.createDataFrame([(1, text), (2, text + "!"), (3, None), (4, "no data")], "doc_id bigint, text string")
    got = {r.doc_id: r for r in pseudonymise(rows, "key").collect()}
    mail, card, date, address, *phone, impossible = got[1].text.split(" ")
    digits = [int(c) for c in card[::-1]]
    assert sum(digits[::2]) % 10 == -sum(d * 2 - 9 * (d > 4) for d in digits[1::2]) % 10
    assert mail.endswith("@mail.example") and mail != "ab.1@mail.example" and impossible == "31/02/2023"
    assert all(0 <= int(part) < 256 for part in address.split(".")) and phone[0] == "+1" and len(date) == 10
    assert got[2].text == got[1].text + "!" and got[3].text is None and got[4].text == "no data"


def test_long_numbers_without_a_valid_checksum_stay(spark):
    # Made-up numbers.
    text = "4111111111111112 and 1234567890123"
    row = pseudonymise(spark.createDataFrame([(1, text)], "doc_id bigint, text string"), "key").first()
    assert row.text == text and row.n_replaced == 0


def test_card_numbers_in_groups_equal_unbroken_ones(spark):
    # Public test numbers; the others are made up.
    texts = ["4111111111111111", "4111 1111 1111 1111", "order 1234 4111-1111-1111-1111", "4111111111111111 97.51.17.173",
             "4111 1111 1111 1111 97.51.17.173", "3782 822463 10005", "1234 4111 1111 1111 1111 123"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r for r in pseudonymise(rows, "key").collect()}
    card = got[0].text
    grouped = " ".join(card[i:i + 4] for i in range(0, 16, 4))
    assert card != texts[0] and got[1].text == grouped
    assert got[2].text == "order 1234 " + grouped.replace(" ", "-")
    assert got[3].text.split(" ")[0] == card and got[4].text.startswith(grouped + " ")
    assert got[3].text.split(" ")[-1] == got[4].text.split(" ")[-1] != "97.51.17.173"
    assert [len(part) for part in got[5].text.split(" ")] == [4, 6, 5] and got[5].text != texts[5]
    assert got[6].text == f"1234 {grouped} 123"
    assert [got[i].n_replaced for i in range(7)] == [1, 1, 1, 2, 2, 1, 1]


def test_licences_follow_their_sentences(spark):
    wrapped = "Permission\n".join(["", SENTENCES["mit-grant"].removeprefix("Permission ")]) + ":\n\n" + SENTENCES["mit-keep"] + "."
    rows = [(1, wrapped), (2, "Text.\nLicensed under CC BY-NC 4.0."), (3, SENTENCES["mit-keep"]), (4, None), (5, "")]
    got = {r.doc_id: r.licenses for r in find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {1: ["MIT"], 2: ["CC-BY-NC-4.0"]}


@pytest.mark.parametrize("mark", ["", "# ", " * "])
@pytest.mark.parametrize("gap", ["\n\n", "\n"])
def test_wrapped_grants_below_a_copyright_line(spark, mark, gap):
    # The copyright holder is made up.
    above = "Copyright (c) 2020 Foo Bar" + gap
    mit = above + textwrap.fill(SENTENCES["mit-grant"] + ":", 70) + "\n\n" + textwrap.fill(SENTENCES["mit-keep"] + ".", 70)
    gpl = above + textwrap.fill(SENTENCES["gpl-free"] + ".", 70) + "\n\nThis program is distributed in the hope"
    rows = [(i, "\n".join(mark + line for line in text.split("\n"))) for i, text in enumerate([mit, gpl])]
    got = {r.doc_id: r.licenses for r in find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {0: ["MIT"], 1: ["GPL-3.0-or-later"]}


def test_notices_and_tags_of_every_licence(spark):
    licences = sorted({name for name, _ in RULES})
    tags = [(f"// SPDX-License-Identifier: {name}\ncode", [name]) for name in licences]
    bsd = [SENTENCES[name] + "." for name in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-name")]
    texts = [*tags, ("SPDX-License-Identifier: (MIT OR GPL-2.0+)", ["MIT", "GPL-2.0-or-later"]),
             ("This project is licensed under the ISC License - see the LICENSE file for details.", ["ISC"]),
             (SENTENCES["lgpl21-free"], ["LGPL-2.1-or-later"]), (" ".join(bsd), ["BSD-3-Clause"]), (" ".join(bsd[:3]), ["BSD-2-Clause"]),
             ("SPDX-License-Identifier: BSD-2-Clause\n" + " ".join(bsd), ["BSD-3-Clause", "BSD-2-Clause"])]
    rows = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(texts)], "doc_id bigint, text string")
    got = {r.doc_id: r.licenses for r in find_licenses(rows).collect()}
    assert got == {i: names for i, (_, names) in enumerate(texts)}


def test_every_known_sentence_has_a_marker_word(spark):
    rows = spark.createDataFrame([(text,) for text in [*SENTENCES.values(), *known_wordings()]], "text string")
    assert rows.filter(~F.col("text").rlike(MARKER)).count() == 0


def test_telephone_and_social_security_numbers_are_linked_and_stay_possible(spark):
    # Made-up numbers.
    texts = ["+1 (555) 123-4567", "+1 555 123 4567", "000-12-3456", "900-12-3456", "123-00-3456", "123-45-0000", "665-12-3456", "667-12-3456"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").selectExpr("*", "1 AS values", "2 AS _values", "3 AS pattern")
    found = pseudonymise(rows, "key")
    assert found.columns == [*rows.columns, "n_replaced"] and found.filter("values = 1 AND _values = 2 AND pattern = 3").count() == len(texts)
    got = [row.text for row in found.orderBy("doc_id").collect()]
    digits = lambda text: re.sub(r"\D", "", text)
    assert digits(got[0]) == digits(got[1]) != digits(texts[0]) and re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", got[0])
    assert got[2:6] == texts[2:6]
    assert all(re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}", text) and text not in texts for text in got[6:])


def test_licence_sentences_count_in_order_and_for_their_own_row(spark):
    grant, keep = SENTENCES["mit-grant"] + ".", SENTENCES["mit-keep"] + "."
    rows = [(1, f"{keep}\n{grant}"), (2, grant), (2, keep), (None, f"{grant}\n{keep}"), (None, "Licensed under the MIT License")]
    got = find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert [(row.doc_id, row.licenses) for row in got] == [(None, ["MIT"])] * 2


def test_white_space_of_any_length_is_formatted():
    tokenizer = ChatTokenizer(read_ranks())
    turns = [{"role": "assistant", "text": "a" + " " * 1_000_000 + "\n" * 20_000 + "b"}]
    assert tokenizer.read_back(*tokenizer.assemble(turns))["turns"] == turns


def test_tagged_secrets_apart_from_those_of_rules():
    # Characters of two bytes come before the made-up secrets; the tagger takes every token for one.
    word = "é" * 3 + " k3Yq9ZtR7pLw2 AKIA" + "Q7" * 9 + " "
    all_secret = SecretTagger([np.zeros((size, 3)) + [9, 0, 0] for size in FEATURES], np.zeros((3, 3)))
    started = time.perf_counter()
    spans, = find_spans([word * 20_000], all_secret)
    assert time.perf_counter() - started < 20
    assert [(kind, start % len(word), end - start) for start, kind, end in spans[-2:]] == [(3, 4, 13), (1, 18, 22)]
    assert len(spans) == 40_000
