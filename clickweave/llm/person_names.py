"""Lists of common person names and context words, used for name detection and surrogate generation."""

# Given names by script and gender.
GIVEN_NAMES = {
    "latin female": """Aisha Alice Amanda Angela Anna Ashley Barbara Brigitte Camille Carmen Catherine Claire Claudia
        Deborah Elizabeth Emily Emma Fatima Francesca Hannah Isabel Jane Jennifer Jessica Julia Karen Katrin Kimberly
        Laura Linda Lisa Lucía Margaret Maria María Marie Mary Melissa Michelle Monika Nancy Nathalie Olivia Patricia
        Priya Rachel Rebecca Sabine Sandra Sarah Sophie Stephanie Susan Ursula""",
    "latin male": """Ahmed Alejandro Andreas Andrew Anthony Antoine Antonio Brian Carlos Charles Christopher Daniel
        David Edward François George Giovanni Hans Hiroshi Jacques James Jason Javier John José Joseph Joshua Juan
        Jürgen Kevin Klaus Louis Luis Matthew Michael Miguel Mohammed Nicolas Pablo Paul Peter Philippe Pierre Rahul
        Richard Robert Ryan Stefan Stephen Steven Thomas Timothy William Wolfgang""",
    "cyrillic female": "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    "cyrillic male": "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    "greek female": "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Μαρία Σοφία",
    "greek male": "Αθανάσιος Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Χρήστος",
}

# Given names that are also ordinary words. They are never used as surrogates.
AMBIGUOUS_GIVEN_NAMES = {
    "female": "Amber Daisy Dawn Faith Grace Holly Hope Ivy Joy Lily Rose Ruby Sue",
    "male": "Bill Bob Chuck Frank Grant Jack Mark Max Nick Ray Rob Will",
}

_LATIN_FAMILY_NAMES = """Baker Becker Bernard Brown Clark Davis Dubois Durand Evans Fernández Fischer García Gómez
    Harris Hoffmann Johnson Laurent Lefèvre López Meyer Miller Moreau Müller Pérez Romero Rossi Sánchez Schmidt
    Schneider Smith Taylor Torres Wagner Walker Weber Wilson"""

# Family names by script and gender. Cyrillic and Greek family names have gendered suffixes.
FAMILY_NAMES = {
    "latin female": _LATIN_FAMILY_NAMES,
    "latin male": _LATIN_FAMILY_NAMES,
    "cyrillic female": "Волкова Иванова Козлова Кузнецова Лебедева Морозова Новикова Петрова Смирнова Соколова",
    "cyrillic male": "Волков Иванов Козлов Кузнецов Лебедев Морозов Новиков Петров Смирнов Соколов",
    "greek female": "Βλάχου Καραγιάννη Μακρή Νικολαΐδη Παπαδάκη Παπαδοπούλου Παππά Σαμαρά",
    "greek male": "Βλάχος Καραγιάννης Μακρής Νικολαΐδης Παπαδάκης Παπαδόπουλος Παππάς Σαμαράς",
}

# Suffixes of Cyrillic and Greek female family names.
FEMALE_ENDING = "(а|я|ου|η|ή|ά)$"

# Typical prefixes and suffixes of family name stems.
FAMILY_ENDING = "^(Mc|O['’])|..(son|sen|ez|[oe]va?|sk[iya]|enko|[iı][cć]h?|escu|mann|stein|[оеё]в|ин|енк|[όο]πο[υύ]λ)$"

# Russian and Greek case and gender suffixes, matched after a stem of at least three letters.
INFLECTION = (
    "(?<=...)(?:(?:[ыиое]м|[ыи]х|ого|[аеёиоуыэюяйь]){1,3}|[αεηιουωάέήίόύώ]{1,3}ς?)$"
)

# Maps a pattern for the original Russian name's suffix to the suffix for its surrogate.
CASE_ENDINGS = {
    "given cyrillic male": {"[ое]м": "ом", "[ая]": "а", "[ую]": "у", "е": "е"},
    "given cyrillic female": {
        "[ыи]": "ы",
        "е": "е",
        "[ую]": "у",
        "[ое]й": "ой",
        "[аяь]": "а",
    },
    "family cyrillic": {
        "[ая]|ого": "а",
        "[ую]": "у",
        "[ыиое]м": "ым",
        "е": "е",
        "ой": "ой",
        "ы": "ы",
        "[ыи]х": "ых",
    },
}

# Consonants, vowels and suffixes for generating synthetic stems once the name lists are exhausted.
SYLLABLES = {
    "latin": ("bdfghklmnprstv", "aeiou"),
    "cyrillic": ("бвгдзклмнпрст", "аеиоу"),
    "greek": ("βγδκλμνπρστ", "αειο"),
}
STEM_ENDINGS = {
    "given latin female": "na lia ra ssa",
    "given latin male": "n r s ld",
    "given cyrillic female": "лин рин слав",
    "given cyrillic male": "мир дан слав",
    "given greek": "ν ρ λ",
    "family latin": "son ner ton man",
    "family cyrillic": "нов ков лев тин",
    "family greek": "νίδ τάκ πουλ",
}

# Titles that precede a name, by gender.
TITLES = {
    "female": "Mrs Ms Miss Frau Madame Mme Mlle Señora Sra Srta Госпожа Κυρία",
    "male": "Mr Herr Herrn Monsieur Señor Sr Господин Κύριος",
    "any": "Dr Prof",
}

# Self-introduction phrases, which signal a name even if it is not listed here.
INTRODUCTIONS = (
    "my name is",
    "mein name ist",
    "ich heiße",
    "je m['’]appelle",
    "me llamo",
    "меня зовут",
)

# Lower-case particles that may precede a family name.
PARTICLES = "van von der den de del della da di du la le"

# Words that label a name in a form or header.
LABELS = "name patient author customer client applicant employee contact attn from cc nom nombre фио пациент автор"

# Greetings, roles and verbs that often directly precede a person's name.
WORDS_BEFORE = """dear hi hello hey thanks regards sincerely cheers president senator minister judge professor doctor
    officer coach sir aunt uncle friend colleague wife husband daughter son met thanked told asked married"""

# Words that often follow a person's name.
WORDS_AFTER = (
    *"said says wrote told asked replied who aged died sagte dijo сказал сказала".split(),
    "was born",
)

# Articles and prepositions, after which a capitalised span is more likely a thing or a place.
EXCLUDED_WORDS_BEFORE = (
    "the a an in at near der die das dem den ein eine im le la les el los las в"
)

# Capitalised words that are never part of a name.
FUNCTION_WORDS = """The This That These Those There Then And But Or If When While After Before Later Yesterday Today In
    On At By For With To Of As Is Are Was It He She We You They My Our Your His Her Their What Why How Please Good
    Thank Der Die Das Und Les Los Las Monday Tuesday Wednesday Thursday Friday Saturday Sunday January February March
    July September October November December"""

# Words indicating that a span names a place, organisation, work or group.
NON_PERSON_WORDS = """San Santa Saint New North South East West Northern Southern United Great Upper Lower Lake Mount Port
    Fort City County State States Republic Kingdom Island Islands River Valley Bay Sea Ocean Street Avenue Ave Road Rd
    Boulevard Blvd Terrace Square Airport University College School Institute Hospital Museum Church Bank Company
    Corporation Inc Ltd Group Foundation Association Society Council Committee Department Ministry Party Union Club
    League Cup Award Times News Press Journal Studio Software Systems Services License Licence Commons Public Act War
    Day World International National Team All Everyone Madam"""
