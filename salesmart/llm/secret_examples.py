"""Synthetic training data to bootstrap the secret scanner until reviewed findings are available.

None of the values are real credentials: Spark derives each from a hash, in the format of either a
type of secret or a common false positive.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_HEX = "0123456789abcdef"
_UPPER_ALPHANUMERIC = string.ascii_uppercase + string.digits
_ALPHANUMERIC = string.ascii_letters + string.digits

# Context for generated values: preceding text, following text and source file paths.
_PROSE_PREFIXES = (
    "",
    "see ",
    "and then the ",
    "Kontakt: ",
    "de la ",
    "is. ",
    "with it, ",
    "\n",
)
_PASSWORD_KEYS = (
    "password=",
    "DB_PASSWORD=",
    'password: "',
    "pwd=",
    'passwd = "',
    "secret: ",
)
_TOKEN_KEYS = (
    'token = "',
    "api_key=",
    'secret: "',
    "access_token=",
    "Authorization: Bearer ",
)
_LABEL_KEYS = ('"key": "', "key = '", 'token: "')
_URL_USER_PREFIXES = (
    "postgres://app:",
    "redis://:",
    "https://deploy:",
    "amqp://worker:",
)
_DIGEST_KEYS = (
    "commit ",
    "sha256: ",
    "checksum=",
    "md5 ",
    'etag: "',
    "revision ",
    "request id ",
)
_SUFFIXES = ("", " and so on", '" of the', "\n", ". Then", '",\n')
_PATHS = (
    "",
    "web",
    "crawl7",
    "notes.txt",
    "src/app.py",
    "deploy/.env",
    "config/prod.yaml",
)
_SAMPLE_PATHS = ("tests/fixtures/login.py", "docs/example.md", "sample/settings.ini")

_PLACEHOLDERS = (
    "changeme",
    "your_api_key_here",
    "xxxxxxxxxxxxxxxx",
    "********",
    "$DB_PASSWORD",
)
_WORDS = (
    "user",
    "account",
    "request",
    "config",
    "manager",
    "default",
    "handler",
    "session",
)


def generate_synthetic_findings(
    spark: SparkSession, rows_per_kind: int = 120
) -> DataFrame:
    """Generate deterministic (path, before, value, after, is_secret) training examples."""
    uuid = F.concat_ws(
        "-",
        *[_random_string(_HEX, n, n, salt) for salt, n in enumerate((8, 4, 4, 4, 12))],
    )
    words = [_random_choice(_WORDS, salt) for salt in range(4)]
    number = _random_string(string.digits, 1, 4)
    phrase = F.concat_ws(
        " ", *[_random_string(string.ascii_lowercase, 1, 7, salt) for salt in range(5)]
    )
    mixed_prefixes = _PROSE_PREFIXES + _TOKEN_KEYS
    positives = [
        (
            mixed_prefixes,
            _add_prefix("AKIA", _random_string(_UPPER_ALPHANUMERIC, 16, 16)),
        ),
        (
            _PROSE_PREFIXES,
            _add_prefix("AKIA", _random_string(string.ascii_uppercase, 16, 16)),
        ),
        (mixed_prefixes, _add_prefix("ghp_", _random_string(_ALPHANUMERIC, 36, 36))),
        (
            mixed_prefixes,
            _add_prefix("sk_live_", _random_string(_ALPHANUMERIC, 24, 32)),
        ),
        (
            _PROSE_PREFIXES,
            _add_prefix(
                "-----BEGIN PRIVATE KEY-----\n",
                _random_string(_ALPHANUMERIC + "+/", 0, 300),
            ),
        ),
        (_TOKEN_KEYS, _random_string(_HEX, 32, 64)),
        (_TOKEN_KEYS, _random_string(_ALPHANUMERIC + "+/", 20, 64)),
        (_PASSWORD_KEYS, _random_string(_HEX, 10, 24)),
        (
            _PASSWORD_KEYS + _URL_USER_PREFIXES,
            _random_string(_ALPHANUMERIC + "!#%", 8, 20),
        ),
    ]
    negatives = [
        (_DIGEST_KEYS + _PROSE_PREFIXES, _random_string(_HEX, 32, 64)),
        (_DIGEST_KEYS + _PROSE_PREFIXES, uuid),
        (
            ("data:image/png;base64,", "integrity=", *_PROSE_PREFIXES),
            _random_string(_ALPHANUMERIC + "+/", 60, 300),
        ),
        (_PASSWORD_KEYS + _TOKEN_KEYS, _random_choice(_PLACEHOLDERS)),
        (
            _URL_USER_PREFIXES,
            _random_choice(("password", "pass", "secret", "admin", *_PLACEHOLDERS)),
        ),
        (_PASSWORD_KEYS + _TOKEN_KEYS, F.concat_ws(".", *words[:2])),
        (mixed_prefixes, F.concat(*map(F.initcap, words), number)),
        (_LABEL_KEYS, phrase),
        (_PROSE_PREFIXES, F.concat_ws("/", *words, number)),
        (
            _PROSE_PREFIXES,
            F.concat(
                _random_string(string.digits, 12, 19),
                _random_string(string.ascii_lowercase, 2, 9),
            ),
        ),
        (
            mixed_prefixes,
            F.concat(
                F.lit("AKIA"),
                _random_string(_UPPER_ALPHANUMERIC, 9, 9),
                F.lit("EXAMPLE"),
            ),
        ),
    ]
    findings = [
        *[
            _build_finding(_PATHS, prefixes, value, True)
            for prefixes, value in positives
        ],
        *[
            _build_finding(_PATHS + _SAMPLE_PATHS, prefixes, value, False)
            for prefixes, value in negatives
        ],
        _build_finding(
            _SAMPLE_PATHS, _PASSWORD_KEYS, _random_string(_ALPHANUMERIC, 6, 10), False
        ),
    ]
    return spark.range(0, rows_per_kind, numPartitions=1).select(
        F.inline(F.array(*findings))
    )


def _build_finding(
    paths: Sequence[str], prefixes: Sequence[str], value: Column, is_secret: bool
) -> Column:
    return F.struct(
        _random_choice(paths, -1).alias("path"),
        _random_choice(prefixes, -2).alias("before"),
        value.alias("value"),
        _random_choice(_SUFFIXES, -3).alias("after"),
        F.lit(is_secret).alias("is_secret"),
    )


def _add_prefix(prefix: str, value: Column) -> Column:
    return F.concat(F.lit(prefix), value)


def _random_choice(choices: Sequence[str], salt: int = 0) -> Column:
    index = F.expr(f"pmod(hash(id, {salt}), {len(choices)}) + 1")
    return F.split_part(F.lit("|".join(choices)), F.lit("|"), index)


def _random_string(
    alphabet: str, min_length: int, max_length: int, salt: int = 0
) -> Column:
    length_expr = f"{min_length} + pmod(hash(id, {salt}, 'length'), {max_length - min_length + 1})"
    char_expr = (
        f"substr('{alphabet}', pmod(hash(id, {salt}, place), {len(alphabet)}) + 1, 1)"
    )
    return F.expr(
        f"array_join(transform(array_repeat(0, {length_expr}), (_, place) -> {char_expr}), '')"
    )
