"""Generate labelled training examples for the PII tagger from an unannotated corpus.

Synthetic PII and hard negatives (values that only resemble PII) are inserted into passages sampled from the corpus.
"""

import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, length, lit, substring

from clickmart.llm.batches import whole_text
from clickmart.llm.pii_patterns import Span
from clickmart.llm.tables import deterministic_uniform

PASSAGE_CHARS = 72

# Template placeholders: # = digit, N = short number, B = byte value, X = hex digit, W = word, T = top-level domain.
_PII_TEMPLATES = {
    "email": (
        *("W@W.T", "W.W@W.T", "W.N@WN.W.T", "W_W@W.W.T", "WN@W-W.T", "W+W@W.T"),
        *(
            "W [at] W.T",
            "W.W[at]W.T",
            "W(at)W.T",
            "W (at) W (dot) T",
            "W [at] W [dot] T",
        ),
    ),
    "ip": (
        "B.B.B.B",
        "B.B.B.B",
        "B.B.B.B",
        "B[.]B[.]B[.]B",
        "2XXX:XXX:XXXX:X:XXXX:XX:XXXX:XXXX",
        "2XXX:XXX::XXXX:XXX",
    ),
    "card": (
        "################",
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        *(
            "+# (###) ###-####",
            "+## ## #### ####",
            "+# ### ### ####",
            "+#-###-###-####",
            "+###########",
        ),
        *(
            "(###) ###-####",
            "(###) ###-####",
            "###-###-####",
            "###-###-####",
            "## ## ## ## ##",
        ),
    ),
}
_HARD_NEGATIVE_TEMPLATES = (
    *(
        "N",
        "N",
        "####",
        "######",
        "########",
        "N.N",
        "N.N",
        "#.N.N",
        "W #.#",
        "N%",
        "$N.##",
        "N,###",
        "N,###,###",
    ),
    *(
        "####-##-##",
        "##.##.####",
        "##/##/####",
        "##:##",
        "##:##:##",
        "####-####",
        "N-N",
        "(####)",
        "(N)",
        "[N]",
        "+N",
    ),
    *(
        "N W N",
        "N, N, N",
        "WN",
        "W-N",
        "X" * 8,
        "X" * 32,
        f'W = "{"X" * 40}"',
        f'"{"X" * 40}"',
    ),
    *(
        "@W",
        "W.T",
        "www.W.T",
        "https://W.T/W",
        "W at W",
        "(W)",
        "[W]",
        "W_W",
        "W-W",
        "W: W",
        "W | W",
        "W!!",
        "W***",
    ),
)
_TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "de", "fr", "es", "io", "co.uk")
_ENDINGS = (" ", " ", " ", " ", ". ", ", ", ".\n", "\n", "; ", "!! ", "%%% ", "? ")

# Also generate lists of values, where a regex match can span adjacent values and cause both to be rejected.
_LIST_PROBABILITY = 0.4
_SEPARATORS = (" ", " ", " ", " ", ", ", "\n")


def sample_passages(
    docs: DataFrame, max_passages: int, seed: int, text: str = "text"
) -> list[str]:
    """Sample one random passage from each of up to `max_passages` documents, dropping passages that may contain PII."""
    texts = docs.select(whole_text(text).alias("text"))
    start = 1 + deterministic_uniform(seed, "text") * greatest(
        length("text") - PASSAGE_CHARS, lit(0)
    )
    passages = texts.select(
        substring("text", start.cast("int"), PASSAGE_CHARS).alias("passage")
    )
    sample = (
        passages.distinct()
        .orderBy(deterministic_uniform(seed, "passage"))
        .head(max_passages)
    )
    return [
        row.passage
        for row in sample
        if not re.search(r"[0-9@]|[\[(]at[\])]", row.passage)
    ]


def generate_synthetic_examples(
    passages: list[str], example_cnt: int, seed: int
) -> list[tuple[str, list[Span]]]:
    """Generate labelled texts of at most `PASSAGE_CHARS`. Some use random words as context, in case the corpus is small."""
    rng = random.Random(seed)
    corpus_words = re.findall(r"[^\W\d_]{2,9}", " ".join(passages))

    def generate_word() -> str:
        if corpus_words and rng.random() < 0.5:
            return rng.choice(corpus_words)
        letters = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(1, 9)))
        return rng.choices((letters, letters.title(), letters.upper()), (16, 3, 1))[0]

    generators = {
        "#": lambda: rng.choice(string.digits),
        "N": lambda: str(rng.randrange(10 ** rng.randint(1, 3))),
        "B": lambda: str(rng.randrange(rng.choice((11, 256, 256, 256)))),
        "X": lambda: f"{rng.randrange(16):x}",
        "W": generate_word,
        "T": lambda: rng.choice(_TOP_LEVEL_DOMAINS),
    }

    def render_random_template(templates: tuple[str, ...]) -> str:
        return "".join(
            generators[char]() if char in generators else char
            for char in rng.choice(templates)
        )

    def generate_snippet() -> tuple[str, list[Span]]:
        """Generate either a hard negative or a list of one or more PII values, with their spans."""
        if (kind := rng.choice((*_PII_TEMPLATES, None, None, None))) is None:
            return render_random_template(_HARD_NEGATIVE_TEMPLATES), []
        snippet = render_random_template(_PII_TEMPLATES[kind])
        spans = [Span(kind, 0, len(snippet))]
        while rng.random() < _LIST_PROBABILITY:
            kind = rng.choice((kind, *_PII_TEMPLATES))
            prefix = snippet + rng.choice(_SEPARATORS)
            if (
                len(extended := prefix + render_random_template(_PII_TEMPLATES[kind]))
                < PASSAGE_CHARS
            ):
                snippet = extended
                spans.append(Span(kind, len(prefix), len(snippet)))
        return snippet, spans

    def generate_example() -> tuple[str, list[Span]]:
        from_corpus = passages and rng.random() < 0.7
        passage = (
            rng.choice(passages)
            if from_corpus
            else " ".join(generate_word() for _ in range(rng.randrange(14)))
        )
        snippet, spans = generate_snippet()
        insert_region = passage[: PASSAGE_CHARS - len(snippet) - 1]
        insert_pos = rng.choice(
            [0, *(match.end() for match in re.finditer(r"\s", insert_region))]
        )
        suffix = (
            rng.choice(_ENDINGS) + passage[insert_pos:] if rng.random() < 0.9 else ""
        )
        spans = [
            Span(kind, insert_pos + start, insert_pos + end)
            for kind, start, end in spans
        ]
        return (passage[:insert_pos] + snippet + suffix)[:PASSAGE_CHARS], spans

    return [generate_example() for _ in range(example_cnt)]
