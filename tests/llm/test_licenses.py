import random
import re
from itertools import pairwise

import pytest

from salesmart.llm.license_templates import TEMPLATES, Template
from salesmart.llm.licenses import find_licenses, label_licenses
from salesmart.llm.queries import document_licenses
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import read_rows, collect_tuples


def pairs(text: str) -> list:
    return list(pairwise(re.findall(r"[a-z]+|\d+(?:\.\d+)?", text.lower())))


def bigrams(text: str) -> set:
    return set(pairs(text))


def find_best_windows(text: str, threshold: float) -> list:
    text_bigrams = pairs(text)
    matches = []
    selected = []
    for name, template in TEMPLATES:
        template_bigrams = bigrams(template)
        width = min(len(pairs(template)), len(text_bigrams))
        for start in range(len(text_bigrams) - width + 1):
            window = set(text_bigrams[start : start + width])
            dice = (
                2
                * len(window & template_bigrams)
                / (len(window) + len(template_bigrams))
            )
            if dice >= threshold:
                matches.append((-dice, -width, name, start))
    for neg_dice, neg_width, name, start in sorted(matches):
        span = set(range(start, start - neg_width))
        if all(2 * len(span & other_span) <= len(span) for *_, other_span in selected):
            selected.append((name, -neg_dice, span))
    return selected


def brute_force_matches(texts: list[str], threshold: float) -> dict:
    """Match every passage and window against every template without pruning."""
    templates = [(name, bigrams(text)) for name, text in TEMPLATES]
    scores = {}
    for doc_id, text in enumerate(texts):
        splits = [re.split(boundary, text) for boundary in ("\n\n", "\n", r"[.!?]\s")]
        for passage in map(bigrams, {text}.union(*splits)):
            neg_dice, name = min(
                (-2 * len(passage & b) / (len(passage) + len(b)), n)
                for n, b in templates
            )
            if -neg_dice >= threshold:
                scores[doc_id, name] = max(-neg_dice, scores.get((doc_id, name), 0))
        for name, dice, _ in find_best_windows(text, threshold):
            scores[doc_id, name] = max(dice, scores.get((doc_id, name), 0))
    return scores


@pytest.mark.parametrize("threshold", [0.5, 0.85, 1.0])
def test_pruned_search_matches_brute_force(spark, threshold):
    rng, texts = random.Random(1), []
    for seed in range(150):
        edited = rng.choice(TEMPLATES[:30] if seed % 2 else TEMPLATES).text.split()
        for _ in range(rng.randrange(1 + len(edited) // 5)):
            pos = rng.randrange(len(edited))
            edited[pos : pos + rng.randrange(2)] = generate_text(
                rng.randrange(3), seed
            ).split()
        parts = [generate_text(rng.randrange(1, 30), seed), " ".join(edited)]
        texts.append(rng.choice([" ", "\n", "\n\n"]).join(parts))
    matches_df = find_licenses(documents(spark, enumerate(texts)), threshold=threshold)
    expected = brute_force_matches(texts, threshold)
    assert len(expected) > 20
    assert {
        (doc_id, name): dice for doc_id, name, dice in collect_tuples(matches_df)
    } == pytest.approx(expected)


def test_ignores_formatting_spelling_and_copyright_holders(spark):
    mit = TEMPLATES[0].text
    commented = "\n".join(f"# {line}" for line in mit.upper().splitlines())
    texts = [
        f"Copyright (c) 2020 Some Holder\n\n{mit}",
        f"{commented}\n\n{generate_text(400, 1)}",
        "Released under the MIT Licence!\nCopyright 2021 Some Holder. All rights reserved.",
        "A tool. Licensed under the GNU General Public License, version 2. Use it as you like.",
        "We discussed whether the MIT License suits a project like this one.",
    ]
    assert sorted(
        collect_tuples(
            label_licenses(documents(spark, enumerate(texts))).drop("license")
        )
    ) == [
        (0, 1.0, ["MIT"]),
        (1, 1.0, ["MIT"]),
        (2, 1.0, ["LicenseRef-All-Rights-Reserved", "MIT"]),
        (3, 1.0, ["GPL-2.0"]),
        (4, None, []),
    ]


def test_each_template_matches_only_its_license_as_header_or_inline(spark):
    texts = []
    for name, text in TEMPLATES:
        header = "\n".join(f"# {line}" for line in text.splitlines())
        texts.append((name, f"{header}\n\n{generate_text(2_000, 1)}"))
        texts.append(
            (
                name,
                f"{generate_text(300, 2)} {text.rstrip('.')} {generate_text(300, 3)}",
            )
        )
    matches_df = find_licenses(documents(spark, enumerate(text for _, text in texts)))
    assert sorted(collect_tuples(matches_df)) == [
        (n, name, 1.0) for n, (name, _) in enumerate(texts)
    ]


def test_detects_inline_notices_and_adjacent_licenses(spark):
    bsd2, bsd3 = (
        next(t for name, t in TEMPLATES if name == f"BSD-{n}-Clause") for n in (2, 3)
    )
    reworded = bsd3.replace("the copyright holder nor", "Some Holder nor")
    licenses_by_text = {
        "This project is licensed under the MIT License.": ["MIT"],
        "Copyright 2021 Some Holder, released under the ISC License since then.": [
            "ISC"
        ],
        f"{bsd2}\n\n{bsd3}\n\n{generate_text(500, 1)}": [
            "BSD-2-Clause",
            "BSD-3-Clause",
        ],
        f"All rights reserved.\n\n{reworded}\n\n{generate_text(500, 1)}": [
            "BSD-3-Clause",
            "LicenseRef-All-Rights-Reserved",
        ],
    }
    labelled_df = label_licenses(documents(spark, enumerate(licenses_by_text)))
    assert dict(collect_tuples(labelled_df["doc_id", "licenses"])) == dict(
        enumerate(licenses_by_text.values())
    )


def test_handles_edge_cases_ties_and_duplicates(spark):
    templates = [
        Template("B", "free to use"),
        Template("A", "Free to use"),
        Template("C", ""),
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "free to use"),
        (50, "free to use"),
        (None, "free to use"),
    ]
    labelled = collect_tuples(
        label_licenses(documents(spark, rows), templates=templates)
    )
    assert len(labelled) == len(rows)
    assert [row[1:] for row in labelled if row[1]] == [("A", 1.0, ["A"])] * 3
    assert label_licenses(documents(spark, [])).isEmpty()
    assert find_licenses(documents(spark, rows), []).isEmpty()


def test_detects_all_license_notices_in_sample(spark, sample_dir):
    notices = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    }
    expected = {
        row["doc_id"]: sorted(
            {notices[line] for line in row["text"].split("\n") if line in notices}
        )
        for row in read_rows(sample_dir, "documents")
    }
    assert any(expected.values())
    assert (
        dict(collect_tuples(document_licenses(spark, sample_dir)["doc_id", "licenses"]))
        == expected
    )
