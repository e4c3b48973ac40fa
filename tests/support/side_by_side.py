"""Run many small checks concurrently, since running them sequentially would leave most cores idle."""

from concurrent.futures import ThreadPoolExecutor


def run_checks(request, check):
    """Call `check(name)` for every selected test that uses this fixture, and return the futures by name."""
    items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(check, name)
            for name in sorted({item.callspec.params["name"] for item in items})
        }
