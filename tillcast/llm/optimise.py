"""L-BFGS optimiser with optional L1 regularisation, for fitting small models to a bounded sample."""

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 10


def minimise(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    l1_penalty: np.ndarray | float = 0.0,
    iterations: int = 200,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimise `loss_fn`, which returns the loss and its gradient, plus an L1 term weighted by `l1_penalty`.

    Uses orthant-wise L-BFGS (OWL-QN; Andrew and Gao, ICML 2007), which reduces to plain L-BFGS without a penalty.
    """
    l1_penalty = np.broadcast_to(l1_penalty, initial_params.shape)
    params = initial_params
    history = deque(maxlen=_HISTORY_SIZE)
    loss, gradient = loss_fn(params)
    loss += l1_penalty @ np.abs(params)
    for _ in range(iterations):
        pseudo_gradient = np.where(
            params == 0,
            gradient - np.clip(gradient, -l1_penalty, l1_penalty),
            gradient + l1_penalty * np.sign(params),
        )
        direction = -_apply_inverse_hessian(pseudo_gradient, history)
        direction[
            (l1_penalty > 0) & (params == 0) & (direction * pseudo_gradient >= 0)
        ] = 0
        orthant = np.where(params == 0, -np.sign(pseudo_gradient), np.sign(params))
        for step_size in 0.5 ** np.arange(30):
            trial_params = params + step_size * direction
            trial_params[(l1_penalty > 0) & (np.sign(trial_params) != orthant)] = 0
            trial_loss, trial_gradient = loss_fn(trial_params)
            trial_loss += l1_penalty @ np.abs(trial_params)
            if trial_loss < loss + 1e-4 * min(
                pseudo_gradient @ (trial_params - params), 0
            ):
                break
        else:
            break
        param_delta = trial_params - params
        grad_delta = np.where(param_delta == 0, 0, trial_gradient - gradient)
        if param_delta @ grad_delta > 0:
            history.append((param_delta, grad_delta))
        improvement = loss - trial_loss
        params = trial_params
        loss = trial_loss
        gradient = trial_gradient
        if improvement <= tolerance * abs(loss):
            break
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    result, alphas = gradient.copy(), []
    for param_delta, grad_delta in reversed(history):
        alphas.append(param_delta @ result / (param_delta @ grad_delta))
        result -= alphas[-1] * grad_delta
    param_delta, grad_delta = history[-1]
    result *= param_delta @ grad_delta / (grad_delta @ grad_delta)
    for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
        result += (
            alpha - grad_delta @ result / (param_delta @ grad_delta)
        ) * param_delta
    return result
