"""Evolutionary search over a mixed settings space, each fitness computed
by a caller function (for example a cross-validated Spark fit).

Space entries: ('float', lo, hi), ('log', lo, hi), ('int', lo, hi) or
('choice', [options]).  Tournament selection, uniform crossover, gaussian
mutation scaled per gene, elitism and early stop on stagnation.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np


def _sample(space: dict, rng: np.random.Generator) -> dict:
    out = {}
    for k, spec in space.items():
        kind = spec[0]
        if kind == "float":
            out[k] = float(rng.uniform(spec[1], spec[2]))
        elif kind == "log":
            out[k] = float(math.exp(rng.uniform(math.log(spec[1]), math.log(spec[2]))))
        elif kind == "int":
            out[k] = int(rng.integers(spec[1], spec[2] + 1))
        elif kind == "choice":
            out[k] = spec[1][int(rng.integers(len(spec[1])))]
        else:
            raise ValueError(f"unknown gene kind {kind}")
    return out


def _mutate(ind: dict, space: dict, rng: np.random.Generator, rate: float) -> dict:
    out = dict(ind)
    for k, spec in space.items():
        if rng.random() >= rate:
            continue
        kind = spec[0]
        if kind == "float":
            out[k] = float(np.clip(out[k] + rng.normal(0, 0.1 * (spec[2] - spec[1])), spec[1], spec[2]))
        elif kind == "log":
            v = math.log(out[k]) + rng.normal(0, 0.1 * (math.log(spec[2]) - math.log(spec[1])))
            out[k] = float(math.exp(np.clip(v, math.log(spec[1]), math.log(spec[2]))))
        elif kind == "int":
            out[k] = int(np.clip(round(out[k] + rng.normal(0, max(1.0, 0.1 * (spec[2] - spec[1])))), spec[1], spec[2]))
        else:
            out[k] = spec[1][int(rng.integers(len(spec[1])))]
    return out


def _diversity(pop: list[dict], space: dict) -> float:
    """Mean over genes of the normalised spread in the population."""
    vals = []
    for k, spec in space.items():
        if spec[0] == "choice":
            vals.append(len({str(p[k]) for p in pop}) / len(spec[1]))
        else:
            xs = np.array([math.log(p[k]) if spec[0] == "log" else p[k] for p in pop], dtype=float)
            lo, hi = (math.log(spec[1]), math.log(spec[2])) if spec[0] == "log" else (spec[1], spec[2])
            vals.append(float(xs.std() / (hi - lo)) if hi > lo else 0.0)
    return float(np.mean(vals)) if vals else 0.0


def evolve(fitness: Callable[[list[dict]], list[float]], space: dict, population: int = 6, generations: int = 3,
           elite: int = 1, mutation_rate: float = 0.3, tournament: int = 2, patience: int = 2, seed: int = 42,
           maximize: bool = True) -> tuple[dict, list[dict]]:
    """Returns (best individual with its fitness, history rows per
    generation: generation, best, worst, mean, diversity, best params).
    ``fitness`` scores a whole generation at once, so its fits can run
    concurrently."""
    rng = np.random.default_rng(seed)
    sign = 1.0 if maximize else -1.0
    pop = [_sample(space, rng) for _ in range(population)]
    history, best, best_fit, stale = [], None, -math.inf, 0
    for gen in range(generations):
        fits = [sign * (f if f is not None else -math.inf) for f in fitness(pop)]
        order = np.argsort(fits)[::-1]
        if fits[order[0]] > best_fit + 1e-12:
            best, best_fit, stale = dict(pop[order[0]]), fits[order[0]], 0
        else:
            stale += 1
        finite = [f for f in fits if math.isfinite(f)]
        history.append({"generation": gen, "best": sign * max(finite) if finite else None,
                        "worst": sign * min(finite) if finite else None,
                        "mean": sign * float(np.mean(finite)) if finite else None,
                        "diversity": _diversity(pop, space), "best_params": dict(pop[order[0]])})
        if stale >= patience or gen == generations - 1:
            break
        nxt = [dict(pop[i]) for i in order[:elite]]
        while len(nxt) < population:
            def pick():
                cand = rng.choice(len(pop), size=tournament, replace=False)
                return pop[max(cand, key=lambda i: fits[i])]
            a, b = pick(), pick()
            child = {k: (a[k] if rng.random() < 0.5 else b[k]) for k in space}
            nxt.append(_mutate(child, space, rng, mutation_rate))
        pop = nxt
    return {"params": best, "fitness": sign * best_fit}, history
