"""Labelled strings from which random keys and ordinary identifiers are learned.

The keys are drawn anew from the usual alphabets and were never in use: letters
and digits, base64 and its form for addresses, base32, and letters of one case
or hexadecimal digits.  The ordinary strings are common words joined the way
identifiers, paths and dated names are.  Their number is fixed, and so is the
random seed: every call gives the same samples.
"""

from __future__ import annotations

import random

UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
KEY_ALPHABETS = (UPPER + LOWER + DIGITS, UPPER + LOWER + DIGITS + "+/", UPPER + LOWER + DIGITS + "-_",
                 UPPER + "234567", UPPER + DIGITS, DIGITS + "ABCDEF", LOWER + DIGITS, DIGITS + "abcdef")
ORDINARY_WORDS = """
about access account action active address after agent all amount and answer api application archive array
article available average back background balance base before between binary block body book branch buffer build
business button cache calendar call cancel category change channel character check child city class clean client
close cloud code collection column command comment common company complete component config connection container
content context control copy count country create current custom customer data database date default delete delivery
description detail development device dictionary different digital directory disable display document domain download
driver edit education element email enable encoding end engine entry environment error event example exception export
external factory failed feature field file filter final first folder following format forward function general get
global government graph group handler have header health height help history home host http https identifier image
import important index info information input instance integer interface international internal invoice issue item
java key label language last layout length level library license limit line link list local location login long
machine main management manager map market message method mode model module month name network new next node
normal not notification null number object offer office online open operation option order organization other output
owner package page parameter parent partition password path payment people performance permission person phone
picture platform player point policy position post preview previous price primary private process product profile
program project property protocol provider public quality query question queue read reason record reference region
register release remote remove report request require resource response result return review role root row rule
sample save schedule schema science score screen script search section security select send sequence server service
session set setting shared shop show simple size social software sort source space special standard start state
static status storage store street string structure style subject submit success support switch system table
tag target task team technology template temporary test text that the theme this thread time title token tool total
track transaction transfer type university unknown update upload url user utility valid value variable version video
view visible warning web week when which widget width window with without word work world write www year zone
avec dans des les pour une vous être responsabilité entreprise développement und der die das nicht geschwindigkeit
versicherung gesellschaft verwaltung entwicklung para los las una con desarrollo empresa información administración
""".split()


def labelled_samples(n: int = 6000) -> list[tuple[str, bool]]:
    """``n`` random keys and ``n`` ordinary strings, each with whether it is random."""
    rng = random.Random(0)
    keys = ["".join(rng.choices(a, k=32)) for a in KEY_ALPHABETS for _ in range(n // len(KEY_ALPHABETS))]
    names = []
    for i in range(n):
        words = rng.choices(ORDINARY_WORDS, k=rng.randint(2, 5))
        name = (("_", "-", "/", "")[i % 4]).join(words)
        if i % 3 == 1:
            name = "".join(w.capitalize() for w in words)
        elif i % 3 == 2 and i % 2:
            name = "_".join(words).upper()
        elif i % 5 == 0:
            name += f"{rng.choice('_-/')}{rng.randint(1990, 2039)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}"
        names.append(name)
    return [(k, True) for k in keys] + [(w, False) for w in names]
