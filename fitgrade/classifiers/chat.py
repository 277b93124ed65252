"""LLM classifier that calls a hosted or self-hosted chat completions endpoint."""

from __future__ import annotations

import json
import os
import urllib.request
from dataclasses import dataclass

from pyspark.sql import SparkSession

from fitgrade.classifiers.protocol import INSTRUCTIONS, REPLY_SCHEMA


@dataclass(frozen=True)
class ChatClassifier:
    """Client that sends each prompt with the grading instructions and requests a reply matching ``REPLY_SCHEMA``.

    Attributes:
        url: Full URL of the endpoint.
        model: Name of the model served by the endpoint.
        key_variable: Environment variable that holds the API key on the executors, if one is required.
            The key itself is never serialized with a job or logged.
    """

    url: str
    model: str
    key_variable: str | None = None
    instructions: str = INSTRUCTIONS
    max_tokens: int = 4096
    timeout_seconds: float = 120.0

    @classmethod
    def from_session(cls, spark: SparkSession) -> ChatClassifier:
        """The classifier named by ``spark.fitgrade.classifier.url``, ``.model`` and ``.keyVariable``."""
        url, model, key_variable = (
            spark.conf.get(f"spark.fitgrade.classifier.{name}", None)
            for name in ("url", "model", "keyVariable")
        )
        if not (url and model):
            raise ValueError(
                "Set spark.fitgrade.classifier.url and spark.fitgrade.classifier.model to use a model."
            )
        return cls(url, model, key_variable)

    def __call__(self, prompt_text: str) -> str:
        payload = {
            "model": self.model,
            "max_tokens": self.max_tokens,
            "messages": [
                {"role": "system", "content": self.instructions},
                {"role": "user", "content": prompt_text},
            ],
            "response_format": {
                "type": "json_schema",
                "json_schema": {
                    "name": "equipment_levels",
                    "strict": True,
                    "schema": REPLY_SCHEMA,
                },
            },
        }
        request = urllib.request.Request(
            self.url, json.dumps(payload).encode(), {"Content-Type": "application/json"}
        )
        if self.key_variable:
            request.add_unredirected_header(
                "Authorization", f"Bearer {os.environ[self.key_variable]}"
            )
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"]
