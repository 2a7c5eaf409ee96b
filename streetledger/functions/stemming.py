"""Snowball stemmer for Russian, implemented with regular expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

VOWELS = "аеиоуыэюя"

# Snowball suffix classes. Suffixes with the `(?<=[ая])` lookbehind only match after а or я.
GERUND = "(?<=[ая])(?:в|вши|вшись)|ив|ивши|ившись|ыв|ывши|ывшись"
REFLEXIVE = "ся|сь"
ADJECTIVE = "ее|ие|ые|ое|ими|ыми|ей|ий|ый|ой|ем|им|ым|ом|его|ого|ему|ому|их|ых|ую|юю|ая|яя|ою|ею"
PARTICIPLE = "(?<=[ая])(?:ем|нн|вш|ющ|щ)|ивш|ывш|ующ"
VERB = (
    "(?<=[ая])(?:ла|на|ете|йте|ли|й|л|ем|н|ло|но|ет|ют|ны|ть|ешь|нно)"
    "|ила|ыла|ена|ейте|уйте|ите|или|ыли|ей|уй|ил|ыл|им|ым|ен|ило|ыло|ено|ят|ует|уют|ит|ыт|ены"
    "|ить|ыть|ишь|ую|ю"
)
NOUN = (
    "а|ев|ов|ие|ье|е|иями|ями|ами|еи|ии|и|ией|ей|ой|ий|й|иям|ям|ием|ем|ам|ом|о|у|ах|иях|ях|ы|ь"
    "|ию|ью|ю|ия|ья|я"
)
DERIVATIONAL = "ост|ость"
SUPERLATIVE = "ейш|ейше"


def stem(token: Column) -> Column:
    """Stem a lowercase token, e.g. `садовая`, `садовой` and `садовую` all become `садов`.

    Tokens without a Russian vowel, such as numbers, are returned unchanged.
    """
    syllable_end = f"[{VOWELS}][^{VOWELS}]"
    inflection = f"(?:{PARTICIPLE})?(?:{ADJECTIVE})|{VERB}|{NOUN}"
    # Suffixes only match after the first vowel (Snowball's RV region). A space inserted there stops
    # the patterns from matching further left. Within RV, the leftmost match is the longest suffix.
    steps = (
        (f"^([^{VOWELS}]*[{VOWELS}])", "$1 "),
        (f"( .*?)(?:{GERUND}|(?:{inflection})?(?:{REFLEXIVE})|{inflection})$", "$1"),
        ("и$", ""),
        (f"( [{VOWELS}]*[^{VOWELS}].*{syllable_end}.*)(?:{DERIVATIONAL})$", "$1"),
        (f"( .*?)(?:(?<=н)н(?:{SUPERLATIVE})?|{SUPERLATIVE}|ь)$", "$1"),
        (" ", ""),
    )
    word = F.translate(token, "ё", "е")
    for pattern, replacement in steps:
        word = F.regexp_replace(word, pattern, replacement)
    return word
