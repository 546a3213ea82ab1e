"""Secret scanner tests. All credentials are fake and come from a seeded random generator."""

import hashlib
import random
import re
import string
import uuid

import pytest
from pyspark.sql import functions as F

from salesmart.llm.queries import read_table
from salesmart.llm.secret_examples import generate_synthetic_findings
from salesmart.llm.secret_scan import (
    MASK,
    SecretModel,
    find_secrets,
    masked,
    train_secret_model,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import create_df, read_rows, collect_tuples

FINDINGS_SCHEMA = (
    "path string, before string, value string, after string, is_secret boolean"
)
ACCEPT_ALL_MODEL = SecretModel("1D")
rng = random.Random(3)


def random_string(
    length: int, alphabet: str = string.ascii_letters + string.digits
) -> str:
    return "".join(rng.choices(alphabet, k=length))


def secrets() -> list[str]:
    return [
        f"AKIA{random_string(16, string.ascii_uppercase + '234567')}",
        f"ghp_{random_string(36)}",
        f"password={random_string(18, '0123456789abcdef')}",
        f'token = "{random_string(40, "0123456789abcdef")}"',
        f"SERVICE_ACCOUNT_2_API_KEY={random_string(32)}",
        f"Authorization: Bearer 7{random_string(44)}",
        f"mysql://reports:{random_string(14)}@db.invalid:3306/sales",
    ]


def look_alikes() -> list[str]:
    return [
        f"commit {random_string(40, '0123456789abcdef')}",
        f"order {uuid.UUID(int=rng.getrandbits(128))}",
        "password=changeme",
        "mongodb://user:password@localhost",
        "api_key = your_api_key_here",
        "token = request.session",
        f"DefaultRequestHandlerConfig{rng.randrange(99)}",
    ]


@pytest.fixture(scope="module")
def model(spark) -> SecretModel:
    return train_secret_model(generate_synthetic_findings(spark))


def test_model_detects_unseen_secrets_and_rejects_false_positives(spark, model):
    def detection_rate(snippets, classifier) -> float:
        texts = [
            f"{generate_text(9, n)} {snippet} {generate_text(5, n)}"
            for n, snippet in enumerate(snippets)
        ]
        return find_secrets(
            documents(spark, enumerate(texts)), classifier
        ).count() / len(texts)

    positives, negatives = (
        [text for _ in range(30) for text in factory()]
        for factory in (secrets, look_alikes)
    )
    assert detection_rate(positives + negatives, ACCEPT_ALL_MODEL) == 1
    assert detection_rate(positives, model) >= 0.98
    assert detection_rate(negatives, model) <= 0.02


def test_spans_are_exact_and_masking_preserves_other_text(spark, model):
    key = f"-----BEGIN PRIVATE KEY-----\n{random_string(64)}\n{random_string(9)}\n-----END PRIVATE KEY-----"
    values = [secrets()[0], random_string(16), key, secrets()[1]]
    template = (
        "{} é😀 pwd='{}' password=changeme\n{}\n" + generate_text(100_000, 1) + " {}"
    )
    raw_text = template.format(*values)
    docs_df = documents(
        spark, [(50, raw_text), (50, raw_text), *enumerate(EDGE_CASE_TEXTS)]
    )
    findings = sorted(collect_tuples(find_secrets(docs_df, model)))
    assert [
        raw_text[start : start + length] for _, start, length, *_ in findings
    ] == values
    assert [row[3] for row in findings] == [
        "aws_access_key",
        "generic",
        "private_key",
        "github_token",
    ]
    assert findings[0][-1] == hashlib.sha256(values[0].encode()).hexdigest()

    masked_df = docs_df.withColumn(
        "text", masked(F.col("text"), F.col("source"), model)
    )
    expected = dict(enumerate(EDGE_CASE_TEXTS)) | {50: template.format(*[MASK] * 4)}
    assert dict(collect_tuples(masked_df.select("doc_id", "text"))) == expected
    assert find_secrets(documents(spark, expected.items()), model).isEmpty()


def test_masks_only_password_in_url(spark, model):
    template = "http://host.invalid:8080/a@b mailto:some.one@host.invalid ftp://me:{}@host.invalid/"
    docs_df = documents(spark, [(1, template.format(random_string(16)))])
    assert collect_tuples(docs_df.select(masked(F.col("text"), F.lit(""), model))) == [
        (template.format(MASK),)
    ]


def test_custom_model_learns_from_file_paths(spark):
    paths = {"tests/login.py": False, "deploy/app.py": True}
    labelled = [
        (p, "pwd=", random_string(14), "", is_secret)
        for p, is_secret in paths.items()
        for _ in range(60)
    ]
    edge_cases = [(None,), (None, None, "x", None, True)]
    custom_model = train_secret_model(
        create_df(spark, FINDINGS_SCHEMA, labelled + edge_cases)
    )
    rows = [
        (n, f"pwd={random_string(14)}", None, path) for n, path in zip((1, None), paths)
    ]
    assert [
        row.doc_id
        for row in find_secrets(documents(spark, rows), custom_model).collect()
    ] == [None]


def test_empty_input_or_training_set_produces_no_findings(spark, model):
    assert find_secrets(documents(spark, []), model).isEmpty()
    empty_model = train_secret_model(create_df(spark, FINDINGS_SCHEMA, []))
    assert find_secrets(documents(spark, enumerate(secrets())), empty_model).isEmpty()


def test_sample_findings_match_injected_secrets(spark, sample_dir, model):
    secret_pattern = re.compile(r'AKIA\w{16}|(?<=password=)\w+|(?<=token = ")\w+')
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    expected = {
        (doc_id, match.start())
        for doc_id in texts
        for match in secret_pattern.finditer(texts[doc_id])
    }
    findings_df = find_secrets(read_table(spark, sample_dir, "documents"), model)
    assert (
        expected
        and set(collect_tuples(findings_df.select("doc_id", "start"))) == expected
    )


def test_detects_full_secret_regardless_of_formatting_and_punctuation(spark, model):
    def make_password() -> str:
        return f"{random_string(5)}7q{random_string(5)}3Z"

    header = "-----BEGIN RSA PRIVATE KEY-----"
    footer = "-----END RSA PRIVATE KEY-----"
    lines = [random_string(64) for _ in range(25)]
    cases = [
        ("password" + " " * 70 + "=" + " " * 70 + "{}\n", make_password()),
        ("password\t:\t{}\n", make_password()),
        ("SERVICE_ACCOUNT_2_PASSWORD      = {}", make_password()),
        ("secret: password: {}", make_password()),
        ("postgres://" + "reader" * 20 + ":{}@db.invalid/", make_password()),
        ('password = "{}" and so on', f"k8({make_password()}"),
        ("pwd='{}', user='someone'", f"{make_password()}];4,x <Y"),
        ('"password": "{}",', f'{make_password()}\\"9x)'),
        ("pwd='{}'", f"k8({make_password()}\\"),
        ('password="{}\nnext line"', make_password()),
        ('key = "host=local server;Password={};default session"', make_password()),
        ('key: "use {} for the default user account"', secrets()[0]),
        ('"private_key": "{}\\n",', "\\n".join([header, *lines, "Ab==", footer])),
        ('"private_key": "{}', "\\r\\n".join([header, *lines])),
        ("{}\nrest", "\n".join([header, "Proc-Type: 4,ENCRYPTED", "", *lines, footer])),
    ]
    docs_df = documents(
        spark, enumerate(template.format(value) for template, value in cases)
    )
    masked_df = docs_df.select("doc_id", masked(F.col("text"), F.col("source"), model))
    assert dict(collect_tuples(masked_df)) == dict(
        enumerate(template.format(MASK) for template, _ in cases)
    )
    spans = sorted(
        collect_tuples(find_secrets(docs_df, model).select("doc_id", "start", "length"))
    )
    assert spans == [
        (n, template.index("{}"), len(value))
        for n, (template, value) in enumerate(cases)
    ]


def test_model_rejects_aligned_placeholders_and_quoted_phrases(spark, model):
    texts = [
        "password          =\tchangeme",
        'password: "Enter your password here"',
        '"key": "the name of a column"',
        'token = "a word, or a part of one"',
        'password = "${DB_PASSWORD}"',
        'api_key: "<your api key>"',
        'secret: "{{ vault_secret }}"',
    ]
    assert collect_tuples(find_secrets(documents(spark, enumerate(texts)), model)) == []
