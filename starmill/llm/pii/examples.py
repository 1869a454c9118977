"""Generate training data for an unlabelled corpus by embedding synthetic PII and hard negatives in its own text."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.constants import collection_literal

# Each of these placeholders in a format is replaced with a random character from its alphabet.
_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}
_PHONE_CUES = ["call ", "phone: ", "Tel. ", "mobile ", "fax ", "Telefon ", "tél : "]
_ID_CUES = ["SSN ", "ssn: ", "social security number ", "tax id ", "passport no. "]
_ACCOUNT_CUES = ["account ", "card number: ", "IBAN ", "Konto ", "carte ", "cuenta: "]
_SECRET_CUES = ['token = "', "api_key=", "password: ", "Bearer ", "secret '"]
_NON_PII_CUES = [
    "",
    "",
    "order ",
    "invoice #",
    "ref: ",
    "serial ",
    "tracking number ",
    "ISBN ",
    "item/",
    "$",
]
_HASH_CUES = ["", "commit ", 'sha1 = "', "checksum: ", "build ", "files/"]

# Each template has a PII kind (None for a hard negative), synthetic formats, and cues that may precede the value.
# Formats used for both positives and negatives can only be distinguished by context.
_EXAMPLE_TEMPLATES = [
    (
        "local_phone",
        ["(###) ###-####", "###-###-####", "###.###.####", "0# ## ## ## ##"],
        ["", "", *_PHONE_CUES],
    ),
    (
        "local_phone",
        ["##########", "###-####", "0### ######", "0##/#######", "### ### ###"],
        _PHONE_CUES,
    ),
    ("national_id", ["###-##-####"], ["", "", *_ID_CUES]),
    ("national_id", ["#########", "### ## ####"], _ID_CUES),
    (
        "account",
        ["DE## #### #### #### #### ##", "FR" + "#" * 25, "GB## ^^^^ #### #### #### ##"],
        ["", "IBAN "],
    ),
    (
        "account",
        ["4111111111111111", "5555.5555.5555.4444", "4012 8888 8888 1881"],
        ["", "card "],
    ),
    (
        "account",
        ["#" * 12, "#" * 16, "#### #### #### ####", "####-####-####-####"],
        _ACCOUNT_CUES,
    ),
    (
        "network_address",
        ["2001:db8:%%%%:%:%%%:%%%%:%%:%%%%", "fe80::%%%%:%%%%", "%%:%%:%%:%%:%%:%%"],
        ["", "from "],
    ),
    (
        "secret",
        ["AKIA#" + "^" * 15, "ghp_#" + "*" * 35, "sk-#" + "*" * 31],
        ["", *_SECRET_CUES],
    ),
    ("secret", ["%" * 32, "%" * 40, "#" + "*" * 27], _SECRET_CUES),
    (
        "spelled_email",
        ["~~~ [at] ~~~~ [dot] com", "~~~.~~~~(at)~~~~~.org", "~~~~# at ~~~~ dot net"],
        ["", "contact "],
    ),
    (
        None,
        [
            "#" * 7,
            "#" * 8,
            "#" * 9,
            "#" * 10,
            "#" * 12,
            "#" * 16,
            "####-####-####-####",
        ],
        _NON_PII_CUES,
    ),
    (
        None,
        [
            "20##-0#-1#",
            "1#.0#.19##",
            "0#/2#/20##",
            "19##-20##",
            "###-####",
            "978-#-###-#####-#",
        ],
        ["", "", "ref "],
    ),
    (
        None,
        [
            "## ### ###",
            "###.###.###",
            "### ### ### EUR",
            "## ## ## ##",
            "#### #### #### ####",
        ],
        ["", "", "$"],
    ),
    (None, ["3##.4##.5##.6##", "1#.2#.####"], ["", "version "]),
    (None, ["1#:3#:0#", "0#:1#:2#:1#", "#:#:#"], ["", "from "]),
    (
        None,
        [
            "%" * 32,
            "%" * 40,
            "%%%%%%%%-%%%%-4%%%-%%%%-%%%%%%%%%%%%",
            "~~~~~-~~~~~~-~~~~~-20##",
        ],
        _HASH_CUES,
    ),
    (None, ["~~~~~~ at ~~~~~~.com, on the dot "], [""]),
]
_CONTEXT_CHARS = 40


def generate_synthetic_examples(
    docs: DataFrame, examples: int = 12_000, max_contexts: int = 500, seed: int = 0
) -> DataFrame:
    """Generate `examples` rows of short `text` with labelled PII `spans` for `fit_detector`.

    The surrounding text is sampled from at most `max_contexts` documents. Tokens containing a digit or "@" are
    removed from it because they could be real PII.
    """
    sanitised_text = F.regexp_replace(
        F.substring("text", 1, 4 * _CONTEXT_CHARS), r"\S*[0-9@]\S*", ""
    )
    hashed_docs = docs.select(
        F.xxhash64("text", F.lit(seed)).alias("lot"), sanitised_text.alias("prose")
    ).dropna()
    sampled_docs = hashed_docs.groupBy(F.pmod("lot", F.lit(max_contexts))).agg(
        F.min_by("prose", "lot").alias("prose")
    )
    contexts = sorted(row.prose for row in sampled_docs.collect()) or [""]

    def choose_random(choices: Column, salt: str) -> Column:
        return choices[_random_index(F.size(choices), F.lit(salt), seed)]

    def fill_placeholder(char: Column, position: Column) -> Column:
        alphabet = F.coalesce(
            F.try_element_at(
                collection_literal(_ALPHABETS, "map<string, string>"), char
            ),
            char,
        )
        return F.substring(
            alphabet, _random_index(F.length(alphabet), position, seed) + 1, F.lit(1)
        )

    templates = collection_literal(
        [
            dict(zip(("kind", "formats", "cues"), template))
            for template in _EXAMPLE_TEMPLATES
        ],
        "array<struct<kind: string, formats: array<string>, cues: array<string>>>",
    )
    before, after = (
        choose_random(collection_literal(contexts, "array<string>"), side)
        for side in ("before", "after")
    )
    template = choose_random(templates, "recipe")
    parts = docs.sparkSession.range(examples).select(
        template.kind.alias("kind"),
        F.concat(
            F.right(before, F.lit(_CONTEXT_CHARS)),
            F.lit(" "),
            choose_random(template.cues, "cue"),
        ).alias("before"),
        F.array_join(
            F.transform(
                F.split(choose_random(template.formats, "format"), ""), fill_placeholder
            ),
            "",
        ).alias("value"),
        F.concat(
            choose_random(F.lit([" ", ". ", ", ", '" ']), "mark"),
            F.left(after, F.lit(_CONTEXT_CHARS)),
        ).alias("after"),
    )
    span = F.struct(
        "kind",
        F.length("before").alias("start"),
        (F.length("before") + F.length("value")).alias("end"),
    )
    spans = F.filter(F.array(span), lambda x: x.kind.isNotNull())
    return parts.select(
        F.concat("before", "value", "after").alias("text"), spans.alias("spans")
    )


def _random_index(count: Column, salt: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64("id", salt, F.lit(seed)), count).cast("int")
