"""Objective for the settings search: maximise the gas rate, with a penalty for low plunger speed."""

from dataclasses import dataclass

from wellcycle.functions.numeric import clamp, clamp_unchecked, number

# The speed floor allows a 1% slowdown and is clamped to this range, in feet per minute.
SPEED_FLOOR_RATIO = 0.99
SPEED_FLOOR_RANGE = (650.0, 800.0)


@dataclass(frozen=True)
class GradientDescentConfig:
    """Gradient descent parameters: ``updates`` steps of ``step_factor`` times the gradient, clipped to ``step_limit``."""

    updates: int = 4
    step_factor: float = 100.0
    step_limit: float = 2.0

    def __post_init__(self) -> None:
        if min(self.updates, self.step_factor, self.step_limit) < 0:
            raise ValueError(f"negative search parameter in {self}")

    @property
    def reach(self) -> float:
        """The maximum total change to a setting across all updates."""
        return self.updates * self.step_limit


def speed_floor(recent_speed: str) -> str:
    """Return the minimum acceptable plunger speed, or null if ``recent_speed`` is null."""
    return clamp(f"({number(SPEED_FLOOR_RATIO)} * {recent_speed})", *SPEED_FLOOR_RANGE)


def speed_shortfall(speed: str, min_speed: str) -> str:
    """Return how far ``speed`` is below ``min_speed``, or 0 if it is not below it."""
    return f"greatest({min_speed} - {speed}, 0D)"


def policy_loss(gas_rate: str, speed: str, min_speed: str) -> str:
    """Return the squared speed shortfall minus the gas rate."""
    return f"(power({speed_shortfall(speed, min_speed)}, 2) - {gas_rate})"


def loss_gradient(
    rate_gradient: str, speed_gradient: str, speed: str, min_speed: str
) -> str:
    """Return the derivative of ``policy_loss`` with respect to an input, given the rate and speed derivatives."""
    return f"(-({rate_gradient}) - 2D * {speed_shortfall(speed, min_speed)} * ({speed_gradient}))"


def clipped_gradient_step(
    setting: str, gradient: str, config: GradientDescentConfig
) -> str:
    """Apply one clipped gradient descent step to ``setting``."""
    step = clamp_unchecked(
        f"{number(config.step_factor)} * {gradient}",
        -config.step_limit,
        config.step_limit,
    )
    return f"({setting} - {step})"
