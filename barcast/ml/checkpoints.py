"""Save and restore the full state of a training run, with one checkpoint file per epoch."""

import io
import json
from dataclasses import asdict

import numpy as np

from barcast.ml.epochs import Run, TrainingState
from barcast.ml.network import Adam
from barcast.sources.files import Location


def save_checkpoint(checkpoint_dir: Location, run: Run) -> None:
    """Checkpoint the latest epoch atomically, so an interrupted write exposes no partial file."""
    _, network, optimizer = run.state
    metadata = {
        "settings": asdict(run.settings),
        "steps": optimizer.steps,
        "history": run.history,
    }
    buffer = io.BytesIO()
    np.savez(
        buffer,
        parameters=network.parameters,
        sums=optimizer.sums,
        best=run.best.parameters,
        record=json.dumps(metadata),
    )
    checkpoint_dir.publish(f"epoch-{run.state.epoch:06d}.npz", buffer.getvalue())


def resume_from_checkpoint(checkpoint_dir: Location, new_run: Run) -> Run:
    """Restore the run from its latest checkpoint, or return `new_run` if there is none."""
    filenames = checkpoint_dir.names()
    if not filenames:
        return new_run
    checkpoint = np.load(io.BytesIO((checkpoint_dir / filenames[-1]).read_bytes()))
    metadata = json.loads(checkpoint["record"].item())
    if json.dumps(metadata["settings"]) != json.dumps(asdict(new_run.settings)):
        raise ValueError(
            f"{checkpoint_dir.path} holds a run with other settings: {metadata['settings']}"
        )
    state = TrainingState(
        len(metadata["history"]),
        new_run.state.network.with_parameters(checkpoint["parameters"]),
        Adam(checkpoint["sums"], metadata["steps"]),
    )
    best = new_run.latest.with_parameters(checkpoint["best"])
    history = tuple(metadata["history"])
    return Run(
        new_run.settings,
        state,
        best,
        new_run.baseline,
        history,
        history[-1]["attempt"] + 1,
    )
