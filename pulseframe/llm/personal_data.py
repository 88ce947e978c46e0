"""Replace personal data by surrogates that keep kind, format and identity.

E-mail addresses, phone and card numbers, IP addresses, secrets and names of
persons are found in whole texts. A keyed permutation of all values of one
format gives each its surrogate: the same value always becomes the same
surrogate, in every document, and two values never share one. Punctuation,
letter case, digits' places and card check digits stay; IP addresses stay valid.
Given names become names of the same gender and script, surnames keep script
and the pattern of vowels, and a surname that stands alone later in the text
follows the full name.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Given names by script and gender. Names that are everyday words as well, such as Will or May, are left out.
GIVEN_NAMES = tuple(tuple(names.split()) for names in (
    """Maria Elena Sophie Claire Julia Laura Hannah Alice Carmen Lucia Ingrid Emily Anna Anne Anja Anke Annette Antje Astrid Barbara Beate Bettina Birgit
    Brigitte Britta Charlotte Christa Christiane Christina Christine Claudia Cornelia Daniela Dagmar Doris Elisabeth Elke Emma Erika Eva Franziska Frieda
    Gabriele Gerda Gisela Greta Gudrun Heike Helga Helene Hilde Ilse Inge Jana Johanna Jutta Karin Katharina Katja Katrin Kerstin Klara Lea Lena Lina Luise
    Manuela Margarete Marie Marion Marlene Martina Melanie Mia Monika Nadine Nicole Nina Petra Renate Rita Ruth Sabine Sabrina Sandra Silke Simone Sofia
    Stefanie Susanne Sylvia Tanja Ulrike Ursula Ute Vanessa Vera Waltraud Abigail Alexandra Alison Amanda Amy Andrea Angela Ann Ashley Audrey Beth Betty
    Brenda Caroline Carol Carolyn Catherine Cheryl Chloe Cynthia Deborah Debra Diana Diane Donna Dorothy Eleanor Elizabeth Ella Evelyn Fiona Gloria Hazel
    Heather Helen Isabella Jacqueline Jane Janet Janice Jennifer Jessica Joan Joyce Judith Judy Julie Karen Kathleen Kathryn Kelly Kimberly Lauren Linda Lisa
    Lucy Madison Margaret Marilyn Martha Mary Megan Melissa Michelle Nancy Natalie Olivia Pamela Patricia Rachel Rebecca Samantha Sarah Sara Sharon Shirley
    Sophia Stephanie Susan Teresa Theresa Tiffany Victoria Virginia Wendy Zoe Adele Agathe Agnès Amélie Anaïs Aurélie Béatrice Bernadette Camille Cécile
    Céline Chantal Chloé Clémence Colette Corinne Danielle Delphine Élise Élodie Émilie Estelle Florence Françoise Geneviève Hélène Inès Isabelle Jeanne
    Josette Juliette Léa Louise Lucie Madeleine Manon Marguerite Martine Mathilde Monique Nathalie Odile Océane Pauline Sandrine Solange Sylvie Thérèse
    Valérie Véronique Virginie Yvette Yvonne Alba Alejandra Alicia Amparo Ana Ángela Antonia Beatriz Blanca Carolina Catalina Concepción Cristina Dolores
    Elvira Emilia Encarnación Esperanza Esther Fernanda Francisca Gabriela Guadalupe Inés Irene Isabel Josefa Juana Lola Lorena Lourdes Lucía Luisa Luz Marta
    María Mariana Mercedes Miriam Montserrat Natalia Noelia Nuria Paula Pilar Raquel Rocío Rosa Rosario Silvia Sofía Sonia Susana Valentina Ximena Yolanda""",
    """Thomas Peter Robert Pierre Carlos Miguel Stefan Daniel Andreas Walter Henry Oliver Achim Albert Alexander Armin Axel Bernd Bernhard Björn Christian
    Christoph Detlef Dieter Dietmar Dirk Eberhard Emil Erich Ernst Felix Florian Franz Friedrich Fritz Georg Gerhard Gerd Günter Günther Gustav Hans Harald
    Hartmut Heinrich Heinz Helmut Herbert Hermann Holger Horst Ingo Jakob Jan Jens Joachim Jochen Johann Johannes Jonas Jörg Josef Jürgen Kai Karl Karsten
    Klaus Konrad Kurt Lars Leon Lothar Ludwig Lukas Lutz Manfred Marcel Marco Markus Martin Matthias Max Maximilian Moritz Niklas Norbert Olaf Otto Paul
    Philipp Rainer Ralf Reinhard Rolf Rudolf Rüdiger Sebastian Siegfried Sven Theodor Thorsten Tobias Torsten Udo Ulrich Uwe Volker Werner Wilhelm Wolfgang
    Aaron Adam Alan Andrew Anthony Arthur Benjamin Bill Bob Bobby Bradley Brandon Brian Bruce Bryan Carl Charles Christopher Craig David Dennis Donald Douglas
    Dylan Edward Eric Ethan Eugene Frank Fred Gary George Gerald Gordon Graham Greg Gregory Harold Harry Howard Ian Jack Jacob James Jason Jeff Jeffrey
    Jeremy Jerry Jesse Jim Joe John Johnny Jonathan Jordan Joseph Joshua Justin Keith Kenneth Kevin Kyle Larry Lawrence Liam Louis Luke Mark Matthew Michael
    Mike Nathan Nicholas Noah Patrick Philip Phillip Ralph Randy Raymond Richard Roger Ronald Roy Russell Ryan Samuel Scott Sean Simon Stephen Steve Steven
    Stuart Terry Timothy Tom Tony Tyler Victor Vincent Wayne William Zachary Adrien Alain André Antoine Arnaud Aurélien Baptiste Benoît Bernard Bertrand
    Bruno Cédric Charlie Claude Clément Damien Denis Didier Dominique Édouard Émile Étienne Fabien Fabrice François Frédéric Gabriel Gaston Gérard Gilbert
    Gilles Grégory Guillaume Guy Henri Hervé Hugo Jacques Jean Jérôme Joël Julien Laurent Léo Loïc Luc Lucas Marc Marcelin Mathieu Maurice Maxime Michel
    Nicolas Olivier Pascal Philippe Quentin Raphaël Raymon Régis Rémi Rémy René Romain Sébastien Serge Stéphane Sylvain Théo Thibault Thierry Tristan Xavier
    Yann Yves Adrián Agustín Alberto Alejandro Alfonso Alfredo Álvaro Andrés Ángel Antonio Arturo Cristian César Diego Domingo Eduardo Emilio Enrique Ernesto
    Esteban Federico Felipe Fernando Francisco Gonzalo Guillermo Gustavo Héctor Ignacio Iván Jaime Javier Jesús Joaquín Jorge José Juan Julio Lorenzo Luis
    Manuel Marcos Mario Mateo Nicolás Óscar Pablo Pedro Rafael Ramón Raúl Ricardo Roberto Rodrigo Rubén Salvador Santiago Sergio Tomás Vicente Víctor""",
    """Анна Мария Елена Ольга Ирина Наталья Светлана Татьяна Александра Алина Алла Анастасия Валентина Валерия Вера Вероника Виктория Галина Дарья Евгения
    Екатерина Елизавета Жанна Зинаида Зоя Инна Ксения Лариса Лидия Людмила Маргарита Марина Надежда Нина Оксана Полина Раиса София Тамара Юлия Яна""",
    """Иван Сергей Дмитрий Алексей Андрей Михаил Николай Владимир Александр Анатолий Антон Аркадий Артём Борис Вадим Валентин Валерий Василий Виктор Виталий
    Вячеслав Геннадий Георгий Григорий Даниил Денис Евгений Егор Игорь Илья Кирилл Константин Леонид Максим Никита Олег Павел Пётр Роман Станислав Степан Юрий"""))
_ALL_NAMES = {name: names for names in GIVEN_NAMES for name in names}
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: What may stand between two digits of a phone number, and of a card number.
_GAP, _CARD_GAP = r"[ .\-/()\u00a0\u202f\u2011]{0,3}", r"[ .\-\u00a0\u202f]?"
_COUNTRY = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: Dates, spans of years and decimals, which are no national phone numbers.
_NO_PHONE = (r"(?!(?:19|20)\d\d[-/. ](?:\d\d?[-/. ]\d\d?|(?:19|20)\d\d)(?!\d))(?!\d\d?[-/. ]\d\d?[-/. ](?:19|20)\d\d(?!\d))(?!\d+\.\d{5,}(?!\d))")


def _digits_after(start: str, n: str, gap: str = _GAP) -> str:
    """Pattern of ``start`` and ``n`` more digits in any groups."""
    return rf"{start}(?:{gap}\d){{{n}}}(?!\d)"


_PHONES = (
    # With a country code: the length is fixed for North America, France and Spain.
    r"(?<![\d+])(?:\+|\b00)[ ]?(?:" + "|".join((
        _digits_after("1", "10"), _digits_after(rf"3[34](?:{_GAP}\(0\))?", "9"), _digits_after(rf"(?=[1-9]){_COUNTRY}(?:{_GAP}\(0\))?", "6,12"))) + ")",
    r"(?<![\d+])(?:\+\d{1,3}[^\w\n]{1,6})?\(?\d{3}[^\w\n]{1,6}\d{3}[^\w\n]{1,6}\d{4}(?!\d)",
    # After a trunk 0: ten digits in pairs in France, 8 to 12 in Germany.
    rf"(?<![\w+])(?<!\d[.\-/])\(?{_NO_PHONE}(?:" + _digits_after("0[1-9]", "4", rf"{_GAP}\d") + "|" + _digits_after("0[1-9]", "6,10") + ")",
    # Without any prefix: ten digits in North America, nine in Spain.
    rf"(?<![\w+])(?<!\d[.\-/])\(?{_NO_PHONE}(?:" + _digits_after(r"[2-9]\d\d", "7") + "|" + _digits_after(r"[6-9]\d", "7") + ")",
)
#: First digits of card numbers by length; the usual lengths come first.
_CARD_STARTS = {16: "(?:2[2-7]|3[05]|[456])", 15: "3[47]", 14: "3[0689]", 19: "[46]", 18: "6", 17: "6", 13: "4"}
#: What is looked for, in order: what an earlier kind has found is hidden from the later ones.
PATTERNS = {
    "email": re.compile(r"(?<![\w.+-])[\w.+-]++@[\w-]++(?:\.[\w-]++)+"),
    "secret": re.compile(r"(?<![A-Za-z0-9])(?:AKIA[0-9A-Z]{16}|(?=[A-Za-z]*\d)(?=\d*[A-Za-z])[A-Za-z0-9]{16,})(?![A-Za-z0-9])"),
    "card": re.compile(r"(?<!\d)(?:(?!00[1-9]\d{10,12}(?!\d))\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?!\d)"),
    "ip": re.compile(rf"(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?![\d]|\.\d)"),
    "phone": re.compile("|".join(_PHONES)),
}
#: Cards in other groups, by length. They count only if their check digit is right.
_GROUPED_CARDS = tuple(re.compile(rf"(?<![\d+])(?={start})\d(?:{_CARD_GAP}\d){{{n - 1}}}(?!\d)") for n, start in _CARD_STARTS.items())
_PHONE_PREFIX = re.compile(rf"\(?(?:(?:\+|00)[ ]?(?=[1-9]){_COUNTRY}(?:{_GAP}\(0\))?|\+\d+|0)?")
_CAPITAL = "A-ZÀ-ÖØ-ÞŒŠŽŁА-ЯЁ"
_NAME = rf"[{_CAPITAL}](?:['’][{_CAPITAL}])?[^\W\d_]+"
#: What may stand between two names of one person.
_LINK = rf"(?:(?: [{_CAPITAL}]\.| (?:van|von|vom|zu|zum|zur|de|del|della|der|den|du|di|da|dos|le|la|las|los|y|ter|bin|al))* |-)"
_NAMES = rf"({_NAME}(?:{_LINK}{_NAME}){{0,3}})"
_FULL_NAME = re.compile(rf"\b({_NAME})(?={_LINK}({_NAME}(?:-{_NAME})*))")
_TITLE = r"(?:Mrs?|Ms|Miss|Dr|Prof|Professor|Doctor|Sir|Lady|Herrn?|Frau|Monsieur|Madame|Mademoiselle|Mme|Mlle|Señora?|Señorita|Sra?|Srta|Don|Doña|Dra|Господин|Госпожа)"
#: Places where persons stand, whatever they are called: after titles and greetings, under closing words, in fields.
CONTEXTS = (
    re.compile(rf"\b(?:{_TITLE}\b\.? |M\. )(?:{_TITLE}\b\.? |med\. )*({_NAME}(?:{_LINK}{_NAME})?)"),
    re.compile(r"\b(?:Dear|Hi|Hello|Hey|Liebe[rs]?|Hallo|Moin|Servus|Ch[eè]re?|Bonjour|Bonsoir|Salut|Querid[oa]|Estimad[oa]|Hola|Дорог(?:ой|ая)|Уважаем(?:ый|ая)|Привет),? "
               rf"{_NAMES}(?: (?:and|und|et|y|e|и|&) {_NAMES})?(?=[ \t]*(?:[,;:!.–-]|$))", re.MULTILINE),
    re.compile(r"(?:[Rr]egards|[Ss]incerely|[Ww]ishes|[Tt]ruly|[Ff]aithfully|Cheers|Thanks|Thank you|Love|Grüßen?|Gruß|Grüssen?|[Cc]ordialement|[Aa]micalement|[Ss]alutations"
               r"|Bien à vous|Bises|[Ss]aludos?|[Aa]tentamente|[Cc]ordialmente|[Aa]brazos?|[Уу]важением)[ \t]*[,.!]?[ \t]*\n\s*[-–—]*[ \t]*"
               rf"{_NAMES}[ \t]*$", re.MULTILINE),
    re.compile(r"\b(?:(?:[Ff]ull|[Ff]irst|[Ll]ast|[Gg]iven|[Ff]amily)?[ _-]?[Nn]ame|NAME|[Ss]urname|[Vv]orname|[Nn]achname|[Nn]om|[Pp]rénom|[Nn]ombre|[Aa]pellidos?|[Ии]мя|[Фф]амилия)"
               rf"[\"'*]*[ \t]*[:=][ \t]*[\"'*]*{_NAMES}"),
)
#: Capitalised words that stand where names do.
_NO_NAMES = frozenset("""The This That These Those There Then They And But Or Of In On At To For From With By As Is Are Was Were Has Had Will Who What When Where Why How He She
    It We You His Her My Your Our Not If So An Sir Madam Sirs All Everyone Everybody Team World Friend Friends Customer Customers Colleague Colleagues Editor Reader Readers
    Der Die Das Den Dem Des Ein Eine Und Oder Aber Im Am Zu Von Mit Auf Ist War Hat Er Sie Es Wir Ihr Ich Damen Herren Welt Kunde Kunden Kollegen Kolleginnen Freunde Leser
    Grüße Le La Les Un Une Et Ou Mais De Du Dans En Est Il Elle Ils Nous Vous Je Ce Monde Tous Toutes Amis Client Collègues El Los Las Una Pero Del Por Con Es Ella Yo Mundo
    Todos Todas Amigos Cliente Señor Señora Señores Monsieur Madame Messieurs Mesdames Herr Frau Mr Mrs Ms Dr Prof""".split())
#: Letters that may stand for one another in surnames.
_LETTERS = ("aeiou", "bcdfghjklmnpqrstvwxyz", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ")
_HEX = "0123456789abcdef"
#: Longer values are not kept in memory.
_KNOWN_CHARS = 100


class Surrogates:
    """Keyed surrogates for single values."""

    def __init__(self, key: str):
        self.key = hashlib.blake2b(key.encode(), digest_size=32).digest()
        self._known = lru_cache(100_000)(self._value)

    def value(self, kind: str, text: str) -> str:
        """Surrogate of a value; only short ones are kept for the next time."""
        return (self._known if len(text) <= _KNOWN_CHARS else self._value)(kind, text)

    def _permute(self, kind: str, digits: list[int], sizes: list[int]) -> list[int]:
        """Another list of the same sizes; for each kind and sizes this is a permutation.

        In turns, each half is moved on by a keyed stream that the other half sets.
        """
        half = len(digits) // 2
        sides, spans = [digits[:half], digits[half:]], [sizes[:half], sizes[half:]]
        start = self.key + hashlib.sha256(f"{kind}|{sizes}".encode()).digest()
        for turn in range(8):
            side = turn % 2
            stream = hashlib.shake_256(start + bytes([turn, *sides[1 - side]])).digest(len(sides[side]))
            sides[side] = [(d + s) % n for d, s, n in zip(sides[side], stream, spans[side], strict=True)]
        return sides[0] + sides[1]

    def _letters(self, kind: str, text: str, alphabets: tuple[str, ...]) -> str:
        """Permute the letters and digits of a text, each within its alphabet and in its case."""
        places = [(i, own, own.index(c.lower())) for i, c in enumerate(text) for own in alphabets if c.lower() in own]
        if not places:
            return text
        out = list(text)
        for (i, own, _), new in zip(places, self._permute(kind, [p[2] for p in places], [len(p[1]) for p in places]), strict=True):
            out[i] = own[new].upper() if text[i].isupper() else own[new]
        return "".join(out)

    def _value(self, kind: str, text: str) -> str:
        plain = ("0123456789", "abcdefghijklmnopqrstuvwxyz")
        if kind == "email":
            name, _, domain = text.rpartition("@")
            *labels, top = domain.split(".")
            return self._letters(kind, name, plain) + "@" + ".".join([*(self._letters("domain", x, plain) for x in labels), top])
        if kind == "ip":
            return ".".join(map(str, self._permute(kind, [int(x) for x in text.split(".")], [256] * 4)))
        if kind == "phone":
            prefix = _PHONE_PREFIX.match(text)[0]
            return _walk(text, lambda x: prefix + self._letters(kind, x[len(prefix):], plain),
                         lambda x: _PHONE_PREFIX.match(x)[0] == prefix and PATTERNS[kind].fullmatch(x))
        if kind == "card":
            off = int(text[-1]) - _check_digit(text[:-1])
            new = _walk(text[:-1], lambda x: self._letters(kind, x, plain), lambda x: any(p.fullmatch(x + "0") for p in (PATTERNS[kind], *_GROUPED_CARDS)))
            return new + str((off + _check_digit(new)) % 10)
        if kind == "secret" and text.startswith("AKIA"):
            return "AKIA" + self._letters(kind, text[4:], ("".join(plain),)).upper()
        if kind == "secret" and set(text.lower()) <= set(_HEX):
            return self._letters(kind, text, plain[:1] + ("abcdef",))
        if kind == "given":
            order = sorted(_ALL_NAMES[text], key=lambda x: hashlib.blake2b(x.encode(), key=self.key).digest())
            return order[(order.index(text) + 1) % len(order)]
        return self._letters(kind, text, _LETTERS if kind == "surname" else plain)

    def rewrite(self, text: str) -> tuple[str, list[tuple[str, int, int, str]]]:
        """The text with surrogates, and (kind, start, end, surrogate) of what was replaced, by place in the given text."""
        out, done, at = [], [], 0
        for start, end, kind in _matches(text):
            new = self.value(kind, text[start:end])
            out += [text[at:start], new]
            done.append((kind, start, end, new))
            at = end
        return "".join([*out, text[at:]]), done


def _walk(text: str, step: Callable[[str], str], fits: Callable[[str], object]) -> str:
    """Take steps of a permutation until the result fits: this is a permutation of all texts that fit, and ends at the latest at ``text``."""
    new = step(text)
    while new != text and not fits(new):
        new = step(new)
    return new


def _matches(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of what is to be replaced, in order and without overlaps."""
    found: list[tuple[int, int, str]] = []
    digits, left = re.search(r"\d", text), text
    for kind, pattern in PATTERNS.items():
        if "@" in text if kind == "email" else digits or kind == "secret" and "AKIA" in text:
            left = _hide(left, kind, pattern, found)
            for grouped in _GROUPED_CARDS if kind == "card" else ():
                left = _hide(left, kind, grouped, found, checked=True)
    return sorted(found + _persons(text, found))


def _hide(text: str, kind: str, pattern: re.Pattern, found: list[tuple[int, int, str]], checked: bool = False) -> str:
    """Add what the pattern finds, with the right check digit if ``checked``, and put line ends in its place."""
    out, done, at = [], 0, 0
    while m := pattern.search(text, at):
        at = m.start() + 1
        if not checked or _check_digit(m[0][:-1]) == int(m[0][-1]):
            found.append((*m.span(), kind))
            out += [text[done:m.start()], "\n" * len(m[0])]
            done = at = m.end()
    return "".join([*out, text[done:]])


def _persons(text: str, found: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Names of persons outside of what was found before; surnames also where they stand alone."""
    taken, places, surnames = sorted(found), set(), set()
    for m in _FULL_NAME.finditer(text):
        if m[1] in _ALL_NAMES and m[2] not in _NO_NAMES:
            places.add(m.span(1))
            surnames.update(re.findall(_NAME, m[2]))
    for pattern in CONTEXTS:
        for m in pattern.finditer(text):
            for group in range(1, pattern.groups + 1):
                for own in re.compile(rf"\b{_NAME}").finditer(text, *m.span(group)) if m[group] else ():
                    if own[0] in _ALL_NAMES:
                        places.add(own.span())
                    else:
                        surnames.add(own[0])
    if surnames := surnames - _NO_NAMES:
        places.update(m.span() for m in re.finditer(rf"\b(?:{'|'.join(sorted(surnames, key=len, reverse=True))})\b", text))
    out, at, end = [], 0, 0
    for a, b in sorted(places):
        while at < len(taken) and taken[at][1] <= a:
            at += 1
        if a >= end and (at == len(taken) or b <= taken[at][0]):
            out.append((a, b, "given" if text[a:b] in _ALL_NAMES else "surname"))
            end = b
    return out


def _check_digit(digits: str) -> int:
    """Luhn check digit of a card number without its last digit."""
    own = [int(c) for c in digits if c.isdigit()][::-1]
    return -sum(d if i % 2 else d * 2 - 9 * (d > 4) for i, d in enumerate(own)) % 10


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Rewrite the text column and add ``entities``: kind, place in the original text and surrogate of each.

    Null texts stay null and have no entities.
    """
    def rewrite(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = Surrogates(key)
        for texts in batches:
            done = [(None, []) if x is None else own.rewrite(x) for x in texts]
            yield pd.DataFrame({"text": pd.Series([x[0] for x in done], dtype=object),
                                "entities": [[dict(zip(("kind", "start", "end", "surrogate"), e, strict=True)) for e in x[1]] for x in done]})

    kind = "text string, entities array<struct<kind: string, start: int, end: int, surrogate: string>>"
    return (docs.withColumn("_rewritten", F.pandas_udf(rewrite, kind)(F.col(text)))
            .withColumns({text: F.col("_rewritten.text"), "entities": F.col("_rewritten.entities")}).drop("_rewritten"))


def shared_surrogates(values: DataFrame, kind: str = "kind", value: str = "value", surrogate: str = "surrogate") -> DataFrame:
    """Collision check over a whole corpus: surrogates that stand for more than one value of their kind."""
    return values.groupBy(kind, surrogate).agg(F.min(value).alias("one"), F.max(value).alias("other")).where("one <> other")
