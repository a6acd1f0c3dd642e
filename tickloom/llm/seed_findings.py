"""Labelled findings for bootstrapping a secret scanner until reviewed findings from the target corpus are available.

All values are synthetic: random characters in documented key formats and in the formats of common
false positives. Nothing here is, or ever was, a working credential.
"""

from collections.abc import Sequence
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    get,
    initcap,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    size,
    split,
    transform,
    upper,
    when,
    xxhash64,
)

NUM_SEED_FINDINGS = 10_000

# Template syntax: <hex 8 12> is 8 to 12 random characters from that alphabet; <word>, <Word> and <WORD> are words.
_ALPHABETS = {
    "hex": digits + "abcdef",
    "digit": digits,
    "lower": ascii_lowercase,
    "upper": ascii_uppercase,
    "code": ascii_uppercase + digits,
    "alnum": ascii_letters + digits,
    "url": ascii_letters + digits + "-_",
    "base64": ascii_letters + digits + "+/",
    "any": ascii_letters + digits + "!#$%*+?@^_-",
    "quoted": ascii_letters + digits + "!#$%*+?@^_-&(),.;<>[]{} ",
}
_NUM_COMMON_WORDS = 3_000

_UUID = "<hex 8 8>-<hex 4 4>-<hex 4 4>-<hex 4 4>-<hex 12 12>"
_ISSUER_TOKENS = (
    "AKIA<code 16 16>",
    "AKIA<upper 16 16>",
    "ASIA<code 16 16>",
    "AIza<url 35 35>",
    "ghp_<alnum 36 36>",
    "github_pat_<alnum 22 22>_<alnum 59 59>",
    "glpat-<url 20 20>",
    "xoxb-<digit 10 13>-<digit 10 13>-<alnum 24 24>",
    "sk_live_<alnum 24 34>",
    "sk-<alnum 20 48>",
    "hf_<alnum 34 34>",
    "eyJ<url 20 40>.eyJ<url 30 120>.<url 43 43>",
    "-----BEGIN PRIVATE KEY-----\n<base64 64 64>\n<base64 64 64>\n-----END PRIVATE KEY-----",
    "-----BEGIN RSA PRIVATE KEY-----\n<base64 64 64>\n<base64 64 64>\n<base64 1 64>",
    "-----BEGIN PGP PRIVATE KEY BLOCK-----\n\n<base64 64 64>\n=<base64 4 4>\n-----END PGP PRIVATE KEY BLOCK-----",
)
_RANDOM_TOKENS = (
    "<hex 10 24>",
    "<hex 24 64>",
    "<alnum 8 20>",
    "<alnum 20 64>",
    "<base64 22 86>==",
    "<url 20 60>",
    _UUID,
)
_PASSWORDS = (
    "<any 8 24>",
    "<Word><word><digit 2 4>!",
    "<word><word><digit 2 6>",
    "<lower 4 8><digit 4 8>",
)
_SHORT_PASSWORDS = (
    "<any 4 7>",
    "<alnum 2 3><digit 1 1><any 1 3>",
    "<lower 3 5><digit 1 2>",
    "<Word><digit 1 2>!",
)
_QUOTED_PASSWORDS = ("<quoted 8 30>", "Bearer <alnum 20 60>")
_PASSPHRASES = (
    "<word> <word> <word>",
    "<word> <word> <word> <word>",
    "<word> <word> <lower 3 8> <word> <word> <word>",
)
_PROMPTS = (
    "<Word> your password",
    "<Word> password",
    "Password <word> <word>",
    "your <word> here",
    "{{ <word> }}",
)
_PLAIN_VALUES = (
    "<word>",
    "<word>",
    "<Word>",
    "<lower 1 3>",
    "<lower 3 10>",
    "<digit 1 2>",
    "null",
    "None",
    "***",
)
_PLACEHOLDERS = (
    "your_<word>_here",
    "YOUR_<WORD>_KEY",
    "${<WORD>_<WORD>}",
    "$<WORD>_<WORD>",
    "{{<word>_<word>}}",
    "<word>.<word>_<word>",
    "<word><Word><Word>",
    "example-<word>",
    "xxxxxxxxxxxxxxxx",
    "********",
    "changeme",
    "[REDACTED]",
    "0123456789abcdef",
    "AKIA<code 9 9>EXAMPLE",
    "ghp_xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx",
)
_IDENTIFIERS = (
    "<word>_<word>_<word>",
    "<word>-<word>-<word>-<digit 1 4>",
    "<Word><Word><Word><digit 1 2>",
    "<WORD>_<WORD>_<WORD>",
    "<WORD><WORD><WORD>",
    "<upper 16 30>",
    "<Word><lower 4 12><Word>",
    "<digit 8 20>",
    "/<word>/<word>/<word>",
    "<digit 4 4>-<digit 2 2>-<digit 2 2>T<digit 2 2>:<digit 2 2>",
    "<word>@<word>.org",
    "<word><word>",
)

_PROSE_PREFIXES = ("<word> <word> ", "<word>. ", "<word>, <word>\n", "")
_SECRET_PREFIXES = (
    "<word> password=",
    "<word>_password: ",
    '"password": "',
    "<word> the password is ",
    '<word> token = "',
    "&access_token=",
    "<word> api_key = '",
    "<WORD>_SECRET_KEY=",
    "client_secret: ",
    "Authorization: Bearer ",
)
_QUOTED_PASSWORD_PREFIXES = (
    '<word> password = "',
    '"password": "',
    "passphrase: '",
    '<word>_secret: "',
    '<WORD>_PWD="',
)
_QUOTED_KEY_PREFIXES = ('<word> key = "', '"token": "', "<word>_key: '", '"auth": "')
_SENTENCE_PREFIXES = ("<word> the password is ", "<word> key is ", "<word> secret is ")
_URL_PREFIXES = ("postgres://<word>:", "<word> https://<word>:")
_HARMLESS_PREFIXES = (
    "<word> commit ",
    "sha256:",
    'checksum = "',
    "<word>_id=",
    '"uuid": "',
    "ETag: ",
    "image/png;base64,",
)
_CONFIG_PREFIXES = ("<word> = ", '"<word>": "', "<word>: ", "?<word>=")
_SUFFIXES = (
    " <word> <word>",
    '"\n<word>',
    "\n",
    "",
    ". <Word>",
    " <word> example <word>",
)

_PLAIN_PATHS = ("", "<word>", "src/<word>/<word>.py", "<word>.org/<word>")
_CONFIG_PATHS = (
    *_PLAIN_PATHS,
    ".env",
    "config/<word>.yml",
    "deploy/<word>.sh",
    "tests/<word>.py",
)
_SAMPLE_PATHS = (
    *_PLAIN_PATHS,
    "README.md",
    "docs/<word>.md",
    "tests/<word>.py",
    "config/<word>.yml",
)


class _FindingSpec(NamedTuple):
    is_secret: bool
    value: Sequence[str]
    before: Sequence[str]
    path: Sequence[str]
    after: Sequence[str] = _SUFFIXES


_FINDING_SPECS = (
    _FindingSpec(True, _ISSUER_TOKENS, _PROSE_PREFIXES, _CONFIG_PATHS),
    _FindingSpec(
        True,
        _ISSUER_TOKENS,
        _SECRET_PREFIXES + _CONFIG_PREFIXES + ("<word>_key_id=",),
        _CONFIG_PATHS,
    ),
    _FindingSpec(True, _RANDOM_TOKENS, _SECRET_PREFIXES, _CONFIG_PATHS),
    _FindingSpec(
        True, _RANDOM_TOKENS + _PASSWORDS * 2, _SECRET_PREFIXES, _CONFIG_PATHS
    ),
    _FindingSpec(
        True,
        _RANDOM_TOKENS + _PASSWORDS,
        _URL_PREFIXES,
        _CONFIG_PATHS,
        ("@<word>.org/<word>",),
    ),
    _FindingSpec(
        True, _SHORT_PASSWORDS, _SECRET_PREFIXES + _SENTENCE_PREFIXES, _CONFIG_PATHS
    ),
    _FindingSpec(
        True,
        _QUOTED_PASSWORDS,
        _QUOTED_PASSWORD_PREFIXES + _QUOTED_KEY_PREFIXES,
        _CONFIG_PATHS,
    ),
    _FindingSpec(True, _PASSPHRASES, _QUOTED_PASSWORD_PREFIXES, _CONFIG_PATHS),
    _FindingSpec(
        False, _PASSPHRASES, _QUOTED_KEY_PREFIXES, _CONFIG_PATHS + _SAMPLE_PATHS
    ),
    _FindingSpec(
        False,
        _PROMPTS,
        _QUOTED_PASSWORD_PREFIXES + _QUOTED_KEY_PREFIXES,
        _CONFIG_PATHS + _SAMPLE_PATHS,
    ),
    _FindingSpec(
        False,
        _PLAIN_VALUES,
        _SECRET_PREFIXES + _SENTENCE_PREFIXES,
        _CONFIG_PATHS + _SAMPLE_PATHS,
    ),
    _FindingSpec(
        False, _RANDOM_TOKENS, _HARMLESS_PREFIXES + _CONFIG_PREFIXES, _SAMPLE_PATHS
    ),
    _FindingSpec(False, _RANDOM_TOKENS, _PROSE_PREFIXES, _SAMPLE_PATHS),
    _FindingSpec(
        False, _PLACEHOLDERS, _SECRET_PREFIXES + _PROSE_PREFIXES, _SAMPLE_PATHS
    ),
    _FindingSpec(
        False,
        (*_PLACEHOLDERS, "password"),
        (*_URL_PREFIXES, "mailto:"),
        _SAMPLE_PATHS,
        ("@<word>.org/<word>",),
    ),
    _FindingSpec(False, _IDENTIFIERS, _PROSE_PREFIXES, _SAMPLE_PATHS),
    _FindingSpec(
        False, _IDENTIFIERS, _CONFIG_PREFIXES + _HARMLESS_PREFIXES, _SAMPLE_PATHS
    ),
)


def generate_seed_findings(
    spark: SparkSession,
    dictionary: Sequence[str],
    count: int = NUM_SEED_FINDINGS,
    seed: int = 0,
) -> DataFrame:
    """Generate ``count`` synthetic (is_secret, value, before, after, path) rows from the first ``dictionary`` words."""
    words = split(lit(" ".join(dictionary[:_NUM_COMMON_WORDS]) or "word"), " ")
    spec_index = (col("id") % len(_FINDING_SPECS)).cast("int")

    def generate_column(name: str) -> Column:
        field_seed = xxhash64("id", lit(seed), lit(name))
        templates = array(
            *(
                split(lit("|".join(getattr(spec, name))), r"\|")
                for spec in _FINDING_SPECS
            )
        )
        return _fill_template(
            _random_choice(templates[spec_index], field_seed), words, field_seed
        ).alias(name)

    is_secret = lit([spec.is_secret for spec in _FINDING_SPECS])[spec_index].alias(
        "is_secret"
    )
    return spark.range(count).select(
        is_secret, *map(generate_column, ("value", "before", "after", "path"))
    )


def _random_choice(choices: Column, seed: Column) -> Column:
    return choices[pmod(seed, size(choices)).cast("int")]


def _fill_template(template: Column, words: Column, seed: Column) -> Column:
    """Fill each template slot with a random value. Splitting on angle brackets puts the slots at odd indices."""
    alphabets = map_from_arrays(
        lit(list(_ALPHABETS)),
        array(*(split(lit(alphabet), "") for alphabet in _ALPHABETS.values())),
    )

    def render_part(part: Column, part_index: Column) -> Column:
        slot_type, min_length, max_length = (get(split(part, " "), i) for i in range(3))
        slot_seed = xxhash64(seed, part_index)
        word = _random_choice(words, slot_seed)
        length = _random_choice(
            sequence(min_length.cast("int"), max_length.cast("int")), slot_seed
        )
        characters = transform(
            sequence(lit(1), length),
            lambda i: _random_choice(alphabets[slot_type], F.hash(slot_seed, i)),
        )
        return (
            when(part_index % 2 == 0, part)
            .when(slot_type == "word", word)
            .when(slot_type == "Word", initcap(word))
            .when(slot_type == "WORD", upper(word))
            .otherwise(concat_ws("", characters))
        )

    return concat_ws("", transform(split(template, "[<>]"), render_part))
