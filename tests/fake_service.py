"""A fake lookup service. The URLs, user agent and responses are dummy test values."""

import json
from contextlib import nullcontext
from types import SimpleNamespace

from tomelens.sources.transports import HttpTransport


def scripted_transport(call_log, statuses, **options):
    """Build a transport that replays each title's ``statuses`` (default 200) and logs calls to the ``call_log`` file."""
    call_log.touch()

    def get(url, headers, timeout):
        attempt = call_log.read_text().count(json.dumps(url))
        with call_log.open("a") as file:
            file.write(json.dumps([url, headers["User-Agent"], timeout]) + "\n")
        status = next(
            (
                codes[attempt]
                for title, codes in statuses.items()
                if f"/{title}/" in url
            ),
            200,
        )
        if status is None:
            raise TimeoutError
        response_headers = {"Retry-After": "1"} if status == 429 else {}
        return SimpleNamespace(
            status_code=status, headers=response_headers, text='{"items":[{"views":2}]}'
        )

    def open_session():
        return nullcontext(SimpleNamespace(get=get))

    base_urls = ("https://metrics.invalid", "https://{project}.invalid/api")
    return HttpTransport(
        *base_urls,
        agent="tests/1.0",
        timeout=5,
        pause=0,
        open_session=open_session,
        **options,
    )


def read_calls(call_log):
    return [tuple(json.loads(line)) for line in call_log.read_text().splitlines()]
