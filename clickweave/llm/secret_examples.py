"""Synthetic training data to bootstrap the secret scanner before any findings have been reviewed.

Each example is a small file containing one credential or one false positive in a realistic context. All values are
generated from a seed; none is a real secret. Examples use the same candidate extraction as the texts to be scanned.
"""

import random
import string
import uuid
from base64 import b64encode

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm.secret_candidates import find_candidates

# Common words used to generate identifiers, comments and human-chosen passwords.
SEED_WORDS = """account admin apple autumn backup basket blue button cache client cloud coffee column created
    customer data date default dragon email engine event field file forest garden green group header host house image
    index item label letter login main master message monkey music name network number orange order owner page paper
    profile project purple query record region report request river server service session shadow silver spring status
    storage stream sunshine system table tiger title update user value window winter worker yellow""".split()

_PASSWORD_NAMES = (
    "password",
    "password",
    "passwd",
    "pwd",
    "pass",
    "passphrase",
    "secret",
)
_KEY_NAMES = (
    "token",
    "token",
    "secret",
    "key",
    "api key",
    "secret key",
    "access key",
    "auth token",
    "credentials",
)
_NON_SECRET_KEY_NAMES = (
    "key",
    "sort key",
    "cache key",
    "primary key",
    "foreign key",
    "partition key",
    "token",
    "pad token",
)
_DIGEST_NAMES = (
    "commit",
    "sha256",
    "md5",
    "checksum",
    "etag",
    "revision",
    "digest",
    "hash",
    "id",
    "uuid",
    "nonce",
)
_ASSIGNMENTS = (
    '{} = "{}"',
    "{}='{}'",
    '"{}": "{}",',
    "const {} = '{}';",
    "'{}' => '{}',",
    '{} := "{}"',
    '{}: "{}"',
)
_BARE_ASSIGNMENTS = ("{}={}", "{}: {}", "export {}={}", "--{}={}", "{} = {}")
_PREFIXES = ("ghp_", "glpat-", "sk_live_", "sk-", "xoxb-", "AIza", "hf_", "npm_")
_PLACEHOLDERS = (
    "your {}",
    "your {} here",
    "example {}",
    "insert {}",
    "dummy {}",
    "replace me",
    "change me",
    "my {}",
)
_PLACEHOLDERS += ("{}", "{} goes here", "placeholder", "redacted", "todo set {}")
_REFERENCES = ("${{{}}}", "${}", "<{}>", "{{{{{}}}}}", "%{}%", "/etc/keys/{}.pem")
_EXPRESSIONS = (
    "os.environ['{}']",
    "process.env.{}",
    "self.{}",
    "{}()",
    "request.form.get('{}')",
    "config.{}",
    "{}",
)
_PROMPTS = (
    "Enter your {}",
    "The {} is required",
    "Invalid {}",
    "Forgot {}?",
    "Confirm the new {}",
    "Missing {}.",
)

_CODE_PATHS = (
    ".env",
    "config/production.yaml",
    "src/{}.py",
    "deploy/{}.tf",
    "lib/{}.js",
    "notes/{}.txt",
    "{}.sh",
)
_TEST_PATHS = (
    "tests/test_{}.py",
    "spec/{}_spec.rb",
    "fixtures/{}.json",
    "examples/{}.js",
    "mocks/{}.go",
)
_OTHER_PATHS = (
    "package-lock.json",
    "yarn.lock",
    "docs/{}.md",
    "{}.html",
    "keys/{}.pub",
    "locale/en.json",
    "{}.log",
)


def generate_synthetic_findings(
    spark: SparkSession, n_files: int = 8_000, seed: int = 0
) -> DataFrame:
    """Run ``find_candidates`` on ``n_files`` synthetic files, with ``is_secret`` true for even-numbered files."""
    generator = _ExampleGenerator(seed)
    files = [
        (doc_id, *generator.file(is_secret=doc_id % 2 == 0))
        for doc_id in range(n_files)
    ]
    findings = find_candidates(
        spark.createDataFrame(files, "doc_id long, path string, text string"), "path"
    )
    return findings.withColumn("is_secret", F.col("doc_id") % 2 == 0)


class _ExampleGenerator(random.Random):
    def file(self, is_secret: bool) -> tuple[str, str]:
        """Generate ``(path, text)``. The path is often uninformative. Passwords in test files count as non-secrets."""
        if is_secret:
            make_line = self.choice(
                [self._password_line, self._key_line] * 2 + [self._bare_key_line]
            )
            paths = (
                _CODE_PATHS
                if make_line == self._password_line
                else _CODE_PATHS + _TEST_PATHS[:2]
            )
        else:
            generators = [self._stand_in_line, self._public_line] * 3 + [
                self._digest_line,
                self._word_line,
            ] * 2
            make_line = self.choice([*generators, self._password_line])
            paths = _CODE_PATHS + _TEST_PATHS + _OTHER_PATHS
        path = self.choice([self.choice(paths), self.choice(paths), "", "{}"])
        if not is_secret and make_line == self._password_line:
            path = self.choice(_TEST_PATHS)
        parts = [
            self._words(self.randrange(6)),
            make_line(),
            self._words(self.randrange(6)),
        ]
        return path.format(self._word()), self.choice("\n ").join(filter(None, parts))

    def _password_line(self) -> str:
        if self.random() < 0.2:
            passphrase = self._words(self.randint(3, 6)).replace(
                " ", self.choice("  -")
            )
            return self._assign(self.choice(_PASSWORD_NAMES), passphrase)
        stem = self.choice([str.lower, str.capitalize, str.title])(
            self._words(self.randint(1, 2))
        ).replace(" ", "")
        if self.random() < 0.25:
            stem = stem.translate(str.maketrans("aeios", "43105"))
        digits = self.choice([self.randint(1960, 2030), self.randint(1, 99), 123])
        password = f"{stem}{self._mark()}{digits}{self.choice([self._mark(), self._mark(), self._word()])}"
        return self._password_use(
            self.choice(
                [password, password, self._noise(self.randint(8, 20), "!#$%&*")]
            )
        )

    def _key_line(self) -> str:
        key = self.choice(
            [self._hex, self._hex, self._uuid, self._base64, self._branded, self._noise]
        )()
        return self._assign(self.choice(_KEY_NAMES), key)

    def _bare_key_line(self) -> str:
        scheme = self.choice(["Bearer", "Basic", "Token"])
        key_type = self.choice(["", "RSA ", "OPENSSH ", "EC "])
        header = f"Authorization: {scheme} {self.choice([self._hex, self._noise, self._base64, self._branded])()}"
        return self.choice(
            [header, self._branded(), self._armoured(f"{key_type}PRIVATE KEY")]
        )

    def _stand_in_line(self) -> str:
        """Generate a credential assignment whose value is a placeholder, a variable reference or a UI message."""
        name = self.choice(_PASSWORD_NAMES + _KEY_NAMES)
        variable = self._name(self.choice([name, self._word()]))
        if self.random() < 0.25:
            return f"{self._name(name)} = {self.choice(_EXPRESSIONS).format(variable)}"
        if self.random() < 0.15:
            return self._assign(name, self.choice(_PROMPTS).format(name))
        placeholder = self._styled(self.choice(_PLACEHOLDERS).format(name))
        reference = self.choice(_REFERENCES)
        masked_value = self.choice(["", "", *_PREFIXES[:4]]) + self.choice(
            "xX*0."
        ) * self.randint(6, 32)
        value = self.choice(
            [placeholder, placeholder, reference.format(variable), masked_value]
        )
        return (
            self._password_use(value)
            if name in _PASSWORD_NAMES
            else self._assign(name, value)
        )

    def _public_line(self) -> str:
        """Generate a high-entropy but public value, such as a public key or an integrity hash."""
        integrity = f"sha{self.choice([256, 384, 512])}-{self._base64()}"
        blob = self._base64(self.randint(30, 600))
        identifier = self.choice([self._noise, self._hex, self._uuid])()
        lines = [
            f'<img src="data:image/{self.choice(["png", "gif", "jpeg"])};base64,{blob}">',
            self.choice(
                [
                    self._assign("integrity", integrity),
                    f"integrity {integrity}",
                    integrity,
                ]
            ),
            f"{self.choice(['ssh-rsa AAAAB3', 'ssh-ed25519 AAAAC3'])}{blob} {self._word()}@{self._word()}",
            self._armoured(self.choice(["PUBLIC KEY", "CERTIFICATE"])),
            self._assign(
                self.choice(["public key", "pub key", "page token", "cache key"]),
                identifier,
            ),
            f"https://{self._word()}.example.{self.choice(['com', 'org'])}/{self._word()}/{identifier}",
            f"https://{self._word()}.example.net/{self._word()[0]}/{identifier}/{self._word()}",
        ]
        return self.choice(lines)

    def _digest_line(self) -> str:
        name = self.choice(_DIGEST_NAMES)
        digest = self.choice([self._hex, self._hex, self._uuid, self._noise])()
        return self.choice(
            [
                self._assign(name, digest),
                f"{name} {digest}",
                digest,
                self._assign(self._word(), digest),
            ]
        )

    def _word_line(self) -> str:
        """Generate a non-secret key assignment or a long identifier containing a digit."""
        if self.random() < 0.5:
            return self._assign(
                self.choice(_NON_SECRET_KEY_NAMES),
                self._styled(self._words(self.randint(1, 3))),
            )
        return self._styled(
            f"{self._words(self.randint(2, 4))} v{self.randint(1, 2030)} {self._words(2)}",
            "/",
        )

    def _password_use(self, password: str) -> str:
        if self.random() < 0.2:
            return f"{self.choice(['postgres', 'mysql', 'https'])}://{self._word()}:{password}@{self._word()}/main"
        return self._assign(self.choice(_PASSWORD_NAMES), password)

    def _assign(self, name: str, value: str) -> str:
        templates = _ASSIGNMENTS if " " in value else _ASSIGNMENTS + _BARE_ASSIGNMENTS
        return self.choice(templates).format(self._name(name), value)

    def _armoured(self, label: str) -> str:
        return f"-----BEGIN {label}-----\n{self._base64(self.choice([48, 300]))}\n-----END {label}-----"

    def _name(self, suffix: str) -> str:
        return self._styled(self.choice([suffix, f"{self._word()} {suffix}"]))

    def _styled(self, words: str, *extra_separators: str) -> str:
        camel_case = words[0] + words.title().replace(" ", "")[1:]
        joined = [
            words.replace(" ", separator)
            for separator in ("_", "_", "-", *extra_separators)
        ]
        return self.choice([camel_case, joined[0].upper(), *joined])

    def _word(self) -> str:
        """Return a common word or a random pseudoword."""
        pseudoword = "".join(
            self.choice("bcdfghklmnprstvw") + self.choice("aeiou") for _ in range(4)
        )
        return self.choice([self.choice(SEED_WORDS), pseudoword[: self.randint(4, 8)]])

    def _words(self, n: int) -> str:
        return " ".join(self._word() for _ in range(n))

    def _mark(self) -> str:
        return self.choice(["", "", "", *"!!#$_"])

    def _noise(self, length: int = 0, symbols: str = "") -> str:
        return "".join(
            self.choices(
                string.ascii_letters + string.digits + symbols,
                k=length or self.randint(16, 48),
            )
        )

    def _hex(self) -> str:
        return self.choice([str.lower, str.lower, str.upper])(
            self.randbytes(self.choice([12, 16, 20, 32])).hex()
        )

    def _uuid(self) -> str:
        return str(uuid.UUID(bytes=self.randbytes(16), version=4))

    def _base64(self, n_bytes: int = 0) -> str:
        return b64encode(
            self.randbytes(n_bytes or self.choice([16, 30, 32, 48, 64]))
        ).decode()

    def _branded(self) -> str:
        jwt = ".".join(
            [f"eyJ{self._noise()}", f"eyJ{self._noise(60)}", self._noise(43)]
        )
        keys = [f"{self.choice(_PREFIXES)}{self._noise(self.randint(20, 48))}"] * 3
        return self.choice([*keys, f"AKIA{self._noise(16).upper()}", jwt])
