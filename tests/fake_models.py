"""A fake live model that logs calls to files so that any executor process can record them."""

import json
import uuid
from collections import Counter
from collections.abc import Callable
from pathlib import Path

from gradeloop.models import LiveModel
from gradeloop.models.shipping import register_module_by_value

register_module_by_value(__name__)


class HttpError(Exception):
    def __init__(self, status_code: int):
        super().__init__(f"HTTP {status_code}")
        self.status_code = status_code


class ScriptedModel:
    """Fake model driven by `script(question, call_number)`.

    The script returns the response text, or an HTTP status code or exception to raise.
    """

    def __init__(self, base_dir: Path, script: Callable[[str, int], object]):
        self.folder = base_dir / "calls"
        self.folder.mkdir()
        self.script = script

    def live(self, **options: object) -> LiveModel:
        return LiveModel(
            lambda: self._complete, sleep=lambda s: self._note("sleep", s), **options
        )

    def noted(self, event_type: str) -> list:
        return [
            json.loads(file.read_text()) for file in self.folder.glob(f"*.{event_type}")
        ]

    def calls(self) -> Counter:
        return Counter(self._question(prompt) for prompt in self.noted("prompt"))

    @staticmethod
    def _question(prompt: str) -> str:
        return prompt.partition("Pregunta: ")[2].removesuffix("\n\nRespuesta:")

    def _note(self, event_type: str, value: object) -> None:
        temp_path = self.folder / uuid.uuid4().hex
        temp_path.write_text(json.dumps(value))
        temp_path.rename(temp_path.with_suffix(f".{event_type}"))

    def _complete(self, prompt: str) -> str | None:
        self._note("prompt", prompt)
        question = self._question(prompt)
        reply = self.script(question, self.calls()[question])
        if isinstance(reply, int):
            raise HttpError(reply)
        if isinstance(reply, Exception):
            raise reply
        return reply
