"""Language, licence, secret and leak scans against brute force, held-out labels and written-out cases."""

import random
import re

from pyspark.sql import functions as F

from opslens.llm import decontamination, formats, language, licenses, secrets

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").withColumn("held_out", F.col("doc_id") % 4 == 2)
    profiles = language.learn_profiles(docs.where(~F.col("held_out")))
    found = language.identify(docs.where("held_out"), profiles)
    right, least, most = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert right > 0.97 and 0 <= least <= most <= 1


def test_odd_texts_have_a_language_or_none(odd_documents, no_documents):
    profiles = language.learn_profiles(odd_documents)
    rows = {r["doc_id"]: r for r in language.identify(odd_documents, profiles).collect()}
    assert {k for k, r in rows.items() if r["lang_pred"] == "und"} == {1, 2, 3}
    assert rows[1]["score"] == 0.0 and rows[4]["piece"] == "a"
    assert language.identify(no_documents, profiles).count() == 0
    assert {r["lang_pred"] for r in language.identify(odd_documents, language.learn_profiles(no_documents)).collect()} == {"und"}


def _leaks(text, items, window):
    words = WORD.findall((text or "").translate(LOWER))
    hit, names = [False] * len(words), set()
    for name, item in items:
        item = WORD.findall((item or "").translate(LOWER))
        n = min(window, len(item))
        windows = {tuple(item[k : k + n]) for k in range(len(item) - n + 1)} if item else set()
        for k in range(len(words) - n + 1):
            if tuple(words[k : k + n]) in windows:
                names.add(str(name))
                hit[k : k + n] = [True] * n
    return len(words), sum(hit), sorted(names)


def test_leaks_equal_brute_force(spark):
    made_up = random.Random(1)
    some = "a b c É d1 E Éa".split()
    items = [(i, " ".join(made_up.choices(some, k=made_up.choice([0, 1, 3, 4, 5, 6, 9])))) for i in range(12)] + [(99, None), (98, "a a a a a a")]
    docs = [(k, "-".join(made_up.choices([*some, "zz"], k=made_up.choice([0, 1, 2, 10, 40, 200])))) for k in range(100)] + [(1000, None), (1001, "a " * 300)]
    table, tests = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    for chars in (10**9, 30):  # one automaton, and several one after another
        found = decontamination.find_leaks(table, tests, window=4, item_chars=chars)
        for r in found.select("*", decontamination.covered_words().alias("n")).collect():
            assert (r["leak_words"], r["n"], r["leak_items"]) == _leaks(dict(docs)[r["doc_id"]], items, 4)


def test_leaks_are_cut_out_and_the_rest_stays(spark, odd_documents, no_documents):
    items = spark.createDataFrame([(1, "three four five six")], "item_id long, text string")
    left = decontamination.remove_leaks(odd_documents, items, window=3)
    texts = {r["doc_id"]: r["text"] for r in left.collect()}
    assert 4 not in texts and texts[1] is None and texts[6] == "word " * 60_000  # 4 of the 7 words are a leak: too many
    texts = {r["doc_id"]: r["text"] for r in decontamination.remove_leaks(odd_documents, items, window=3, most_covered=0.9).collect()}
    assert texts[4] == "one two  seven"
    assert left.schema == odd_documents.schema and left.where("piece is not null").count() == 7
    assert decontamination.remove_leaks(odd_documents, items.limit(0)).count() == odd_documents.count()
    assert decontamination.remove_leaks(no_documents, items).count() == 0


def test_secrets_by_pattern_and_by_format(spark, odd_documents, no_documents):
    # All credentials here are made up for this test.
    made_up = random.Random(2)
    key = lambda: "".join(made_up.choices("0123456789abcdefGHIJKLxyz", k=32))
    hidden, access = key(), "AKIA" + "A1B2C3D4E5F6G7H8"
    docs = [(k, f'the api_key = "{key()}" here') for k in range(60)]
    docs += [(100, f"É plain {hidden} end"), (101, f"{access} token: abc secret: token : abcdefgh"), (102, "a-very-long-word-of-release-notes-1")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    learned = secrets.learn_formats(table)
    found = {r["doc_id"]: [(x["kind"], x["start"], x["end"]) for x in r["secrets"]] for r in secrets.find_secrets(table, learned).collect()}
    assert found[0] == [("assign", 4, 4 + len('api_key = "') + 32)]
    assert found[100] == [("format", 8, 40)]
    assert found[101] == [("access", 0, 20)]  # both values are too short, and the second takes the word "token" with it
    assert found[102] == []
    masked = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(table).collect()}
    assert masked[0] == 'the api_key = "[secret]" here' and masked[100] == "É plain [secret] end"
    assert secrets.mask_secrets(odd_documents).exceptAll(odd_documents).count() == 0
    assert secrets.find_secrets(no_documents, {}).count() == 0


def test_credentials_of_several_families_are_found_where_no_name_stands_before(spark):
    # All credentials here are made up for this test.
    made_up = random.Random(9)
    letters = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    draw = {"gxp_": lambda: "gxp_" + "".join(made_up.choices(letters, k=36)), "sq-live-": lambda: "sq-live-" + "".join(made_up.choices("0123456789abcdef", k=23)), "": lambda: "".join(made_up.choices(letters, k=40))}
    docs = [(k, f"token = {make()}") for k, make in enumerate([*draw.values()] * 100)]
    hidden = {1000 + k: make() for k, make in enumerate([*draw.values()] * 20)}
    docs += [(k, f"see https://x.example/{v} there") for k, v in hidden.items()]
    names = ["internationalization20", "test_the_module_loader_v2_again", "gxp_is_the_name_of_a_module_2", "release-notes-2024-01-draft-b", "AbstractSingletonProxyFactoryBean2"]
    docs += [(2000 + k, f"see {name} there") for k, name in enumerate(names)]
    signed = draw[""]() + "0123456789" * 3
    table = spark.createDataFrame(docs, "doc_id long, text string")
    learned = secrets.learn_formats(table)
    assert {"assign", "assign gxp_", "assign sq-live-"} <= set(learned)
    found = {r["doc_id"]: [r["text"][x["start"] : x["end"]] for x in r["secrets"] if x["kind"] == "format"] for r in secrets.find_secrets(table, learned, keep_text=True).collect()}
    prefixed = [k for k, v in hidden.items() if v.startswith(("gxp_", "sq-live-"))]
    assert sum(found[k] == [hidden[k]] for k in prefixed) >= 0.9 * len(prefixed)
    assert {names[k]: found[2000 + k] for k in range(len(names)) if found[2000 + k]} == {}
    assert secrets.format_spans(signed, learned, [(40, "hex", len(signed), 40)]) == [(0, "format", 40, 0)]


def test_formats_tell_their_own_strings_from_others():
    made_up = random.Random(4)
    draw = lambda: "key_" + "".join(made_up.choices("0123456789abcdef", k=20))
    learned = formats.learn_format([draw() for _ in range(300)])
    assert sum(learned.likelihood(draw()) >= learned.least for _ in range(200)) > 180
    assert learned.likelihood("just-some-ordinary-words") < learned.least
    assert formats.learn_format([]).least == 0.0


def test_license_rules(spark, odd_documents, no_documents):
    docs = [
        (1, "SPDX-License-Identifier: Apache-2.0\nMIT License mit license"),
        (2, "GNU Lesser General Public License v3, or the GPL v2"),
        (3, "No licence at all; transmit license plates"),
        (4, "Licensed under CC BY-NC 4.0."),
    ]
    rows = {r["doc_id"]: r for r in licenses.find_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert rows[1]["labels"] == ["apache-2.0", "mit"] and rows[1]["score"] == 1.0
    assert [tuple(p) for p in rows[1]["phrase_places"]] == [(6, "mit"), (8, "mit")]
    assert rows[2]["labels"] == ["gpl", "gpl-2.0", "lgpl-3.0"]  # the phrase counts even inside a longer name
    assert rows[3]["labels"] == [] and rows[3]["score"] == 0.0 and rows[4]["labels"] == ["cc-by-nc-4.0"]
    odd = {r["doc_id"]: r["n_words"] for r in licenses.find_licenses(odd_documents).collect()}
    assert (odd[1], odd[2], odd[3], odd[4], odd[6]) == (0, 0, 0, 7, 60_000)
    assert licenses.find_licenses(no_documents).count() == 0
    assert len(licenses.rules()) > 200


def _labels(spark, texts):
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    return [(r["labels"], r["score"]) for r in found.orderBy("doc_id").collect()]


def test_weaker_license_matches_count_unless_they_lie_within_stronger_ones(spark):
    texts = ["served by Apache 2.4.41", "apache, 2 horses", "Apache License, Version 2.0", "the Apache 2.0 license", "3-clause BSD license", "under GPL v2.0.", "Licensed under Apache 2.0"]
    assert [labels for labels, _ in _labels(spark, texts)] == [[], [], ["apache", "apache-2.0"], ["apache-2.0"], ["bsd-3-clause"], ["gpl-2.0"], ["apache-2.0"]]
    text = "É 👍 MIT License; Released under the ISC license as published by MIT license"
    found = licenses.find_licenses(spark.createDataFrame([(text,)], "text string").withColumn("whole", F.col("text"))).first()
    assert sorted((m["label"], text[m["start"] : m["end"]]) for m in found["mentions"]) == [
        ("isc", "ISC license as published by"), ("isc", "Released under the ISC license"), ("mit", "MIT License"), ("mit", "MIT license"),
    ]


def test_license_names_broken_over_lines(spark):
    names = {
        "GNU General\nPublic License version 3": "gpl-3.0", "Creative\n  Commons Attribution License": "cc", "GNU Free\nDocumentation License": "gfdl",
        "SIL Open\n\tFont License": "ofl-1.1", "Open\r\nDatabase License": "odbl", "CC\nBY\nSA\n4.0": "cc-by-sa-4.0", "MIT\nNo Attribution": "mit-0",
        "European\nUnion Public Licence": "eupl", "Python\nSoftware Foundation License": "psf", "Library\nGeneral Public License": "lgpl-2.0",
    }
    found = _labels(spark, names)
    assert [name for name, (labels, _) in zip(names.values(), found, strict=True) if name not in labels] == []


def test_license_identifiers_in_tags_and_grants(spark):
    own = {
        "Apache-1.0": "apache", "AGPL-1.0": "agpl", "GPL-1.0": "gpl", "GFDL-1.3": "gfdl", "CC-BY-NC-SA-3.0": "cc-by-nc-sa", "CC-BY-NC-ND-3.0": "cc-by-nc-nd", "CC-BY-NC-3.0": "cc-by-nc",
        "CC-BY-SA-2.0": "cc-by-sa", "CC-BY-ND-4.0": "cc-by-nd", "CC-BY-2.0": "cc", "MPL-1.0": "mpl", "EPL-1.0": "epl", "EUPL-1.2": "eupl", "CDDL-1.0": "cddl", "Artistic-2.0": "artistic",
        "PSF-2.0": "psf", "ODbL-1.0": "odbl",
    }
    same = {label for label, _, _ in licenses.LICENSES} - set(own.values()) - {"lgpl", "bsd"}  # these two have no identifier without a version
    own |= {label.upper(): label for label in same}
    tags = _labels(spark, [f"// SPDX-License-Identifier: {name}\nint x;" for name in own])
    assert {name: found for name, found in zip(own, tags, strict=True) if found != ([own[name]], 1.0)} == {}
    texts = ["Released under MIT.", "SPDX-License-Identifier: (Apache-2.0 OR ISC) AND MIT", "SPDX-License-Identifier: MPL-2.0-or-later", "permits the misc. zlib calls", "Published under ISC"]
    assert _labels(spark, texts) == [(["mit"], 0.9), (["apache-2.0", "isc", "mit"], 1.0), (["mpl-2.0"], 1.0), ([], 0.0), (["isc"], 0.9)]
