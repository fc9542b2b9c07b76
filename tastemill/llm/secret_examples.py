"""Synthetic training examples for the secret tagger, for teams without hand-labelled leaks.

Real secrets cannot be shipped, so random strings in well-known formats are injected into passages
from the user's own corpus, along with hard negatives. Every value here is synthetic.
"""

import random
import re
import string
from collections.abc import Iterator, Sequence

Example = tuple[str, list[tuple[int, int]]]

# Template syntax: {name:min-max} expands to that many random characters from an alphabet, {word}
# expands to a word from the corpus, and «» delimit the secret.
_ALPHABETS = {
    "alnum": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "urlsafe": string.ascii_letters + string.digits + "-_",
    "upper": string.ascii_uppercase + string.digits,
    "lower": string.ascii_lowercase + string.digits,
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "digits": string.digits,
    "symbol": "!#$%&*@",
}
_KEY_TEMPLATES = (
    "ghp_{alnum:36-36}",
    "github_pat_{alnum:22-22}_{alnum:40-59}",
    "glpat-{urlsafe:20-20}",
    "xoxb-{digits:10-13}-{digits:10-13}-{alnum:24-24}",
    "sk_live_{alnum:24-32}",
    "sk-{alnum:32-48}",
    "AIza{urlsafe:35-35}",
    "ASIA{upper:16-16}",
    "AKIA{upper:16-16}",
    "npm_{alnum:36-36}",
    "eyJ{urlsafe:17-33}.eyJ{urlsafe:20-60}.{urlsafe:43-43}",
    "{alnum:32-64}",
    "{hex:32-64}",
    "{HEX:32-64}",
)
_PASSWORD_TEMPLATES = (
    "{alnum:8-24}",
    "{lower:8-24}",
    "{base64:20-43}=",
    "{word}{digits:2-4}",
    "{Word}{digits:1-4}{symbol:1-1}",
    "{alnum:3-8}{symbol:1-1}{alnum:3-8}",
    "{hex:8-8}-{hex:4-4}-{hex:4-4}-{hex:4-4}-{hex:12-12}",
)
_SECRET_NAMES = (
    "password passwd pwd pass passphrase secret token api_key apiKey access_key private_key auth "
    "credentials client_secret clientSecret DB_PASSWORD SECRET_KEY AUTH_TOKEN {word}_token "
    "{word}_key {WORD}_PASS"
).split()
_NON_SECRET_NAMES = (
    "user name host port id version mode timeout region {word} {word}_id {WORD}".split()
)
_ASSIGNMENT_TEMPLATES = (
    '%s = "%s"',
    "%s = '%s'",
    "%s=%s",
    "%s: %s",
    '"%s": "%s",',
    "--%s=%s",
    "%s = %s",
)
_CONFIG_TEMPLATES = (
    "Authorization: Bearer «{urlsafe:20-60}»",
    "Authorization: Basic «{base64:18-42}==»",
    "postgres://{word}:«{alnum:8-20}»@{word}.example.com:{digits:4-4}/{word}",
    "https://{word}:«{word}{digits:2-4}»@{word}.example.org/{word}",
    "-----BEGIN PRIVATE KEY-----\n«{base64:64-64}»\n«{base64:20-60}=»\n-----END PRIVATE KEY-----",
)
_HARD_NEGATIVE_TEMPLATES = (
    "{word}.{digits:1-2}@{word}{digits:0-1}.example.com",
    "{digits:1-3}.{digits:1-3}.{digits:1-3}.{digits:1-3}",
    "+{digits:1-2} ({digits:3-3}) {digits:3-3}-{digits:4-4}",
    "{digits:1-19}",
    "{digits:4-4}-{digits:2-2}-{digits:2-2}T{digits:2-2}:{digits:2-2}:{digits:2-2}Z",
    "https://{word}.example.org/{word}/{word}-{word}?{word}={digits:1-6}",
    "/{word}/{word}/{word}_{digits:1-4}.txt",
    "{hex:8-8}-{hex:4-4}-{hex:4-4}-{hex:4-4}-{hex:12-12}",
    "{hex:6-12}",
    "v{digits:1-2}.{digits:1-2}.{digits:1-2}",
    "{word}{Word}{Word}{Word}",
    "{Word}{Word}{Word}{Word}{Word}({word}_{word})",
    "{WORD}_{WORD}_{WORD}",
    "{word}_{word}_{word}_{word}",
    "{word}{word}{word}{word}{word}",
    "{Word}{word}{word}{word}",
    "{Word}{word}{Word}{word}",
    "{WORD}{WORD}{WORD}",
    "{word}{digits:1-3}",
)
_PLACEHOLDERS = (
    "null",
    "None",
    "true",
    "${{WORD}}",
    "<{word}>",
    "********",
    "[SECRET]",
)
_MENTION_TEMPLATES = ("the %s {word}", "your %s is {word}", "%s, {word}", "a %s.")
_FILLER_WORDS = "the a of to and in is for with on this that service account settings example".split()
_FIELD = re.compile(r"\{(\w+)(?::(\d+)-(\d+))?\}")


def generate_synthetic_examples(
    texts: Sequence[str], count: int, seed: int
) -> Iterator[Example]:
    """Yield passages of ``texts`` with injected secrets and hard negatives, plus secret spans."""
    rng = random.Random(seed)
    sources = [words for text in texts if (words := re.findall(r"\S+\n?", text))] or [
        _FILLER_WORDS
    ]
    for _ in range(count):
        words = rng.choice(sources)
        start = rng.randrange(len(words))
        passage = [
            re.sub("[«»]", "", word)
            for word in words[start : start + rng.randrange(24)]
        ]
        vocabulary = [
            word.lower() for word in passage if word.isalpha()
        ] + _FILLER_WORDS
        for _ in range(rng.randrange(4)):
            snippet = _fill_template(_sample_template(rng), vocabulary, rng)
            on_own_line = rng.random() < 0.3 or "\n" in snippet
            position = rng.randint(0, len(passage))
            punctuation = rng.choice(["", "", "", ".", ",", "!"])
            passage.insert(
                position, f"\n{snippet}\n" if on_own_line else snippet + punctuation
            )
        yield _parse_span_markers(" ".join(passage))


def _sample_template(rng: random.Random) -> str:
    pick = rng.choice
    return pick(
        [
            f"«{pick(_KEY_TEMPLATES)}»",
            pick(_ASSIGNMENT_TEMPLATES)
            % (pick(_SECRET_NAMES + _NON_SECRET_NAMES), f"«{pick(_KEY_TEMPLATES)}»"),
            pick(_ASSIGNMENT_TEMPLATES)
            % (pick(_SECRET_NAMES), f"«{pick(_PASSWORD_TEMPLATES)}»"),
            pick(_CONFIG_TEMPLATES),
            pick(_HARD_NEGATIVE_TEMPLATES),
            pick(_HARD_NEGATIVE_TEMPLATES),
            pick(_ASSIGNMENT_TEMPLATES)
            % (
                pick(_NON_SECRET_NAMES),
                pick(_HARD_NEGATIVE_TEMPLATES + ("{word}",) * 4),
            ),
            pick(_ASSIGNMENT_TEMPLATES) % (pick(_SECRET_NAMES), pick(_PLACEHOLDERS)),
            pick(_MENTION_TEMPLATES) % pick(_SECRET_NAMES),
        ]
    )


def _fill_template(template: str, words: Sequence[str], rng: random.Random) -> str:
    def render_field(field: re.Match) -> str:
        name, min_length, max_length = field.groups()
        if name in _ALPHABETS:
            length = rng.randint(int(min_length), int(max_length))
            return "".join(rng.choices(_ALPHABETS[name], k=length))
        return {"word": str.lower, "Word": str.title, "WORD": str.upper}[name](
            rng.choice(words)
        )

    return _FIELD.sub(render_field, template)


def _parse_span_markers(marked_text: str) -> Example:
    text, spans = "", []
    for index, part in enumerate(re.split("[«»]", marked_text)):
        if index % 2:
            spans.append((len(text), len(text) + len(part)))
        text += part
    return text, spans
