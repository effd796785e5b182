"""Fault injection for simulating a job that fails mid-run."""


def fail_once_after(monkeypatch, target, method_name):
    """Patch a method so its next call completes and then raises, simulating a killed job."""
    original = getattr(target, method_name)

    def call_then_raise(*args, **kwargs):
        monkeypatch.setattr(target, method_name, original)
        original(*args, **kwargs)
        raise RuntimeError("lights out")

    monkeypatch.setattr(target, method_name, call_then_raise)
