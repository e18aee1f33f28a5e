"""Seawater properties."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# UNESCO 1981 equation of state at atmospheric pressure: pure-water density coefficients
# (powers 0..5 of temperature), then the salinity terms for S, S^1.5 and S^2.
PURE_WATER = (999.842594, 6.793952e-2, -9.095290e-3, 1.001685e-4, -1.120083e-6, 6.536332e-9)
SALT_S = (8.24493e-1, -4.0899e-3, 7.6438e-5, -8.2467e-7, 5.3875e-9)
SALT_S15 = (-5.72466e-3, 1.0227e-4, -1.6546e-6)
SALT_S2 = 4.8314e-4


def _poly(t: Column, coefs) -> Column:
    out = F.lit(0.0)
    for c in reversed(coefs):
        out = out * t + F.lit(c)
    return out


def density_at_surface(salinity, temperature) -> Column:
    """Seawater density in kg/m3 at atmospheric pressure from practical salinity and deg C."""
    s = F.col(salinity) if isinstance(salinity, str) else salinity
    t = F.col(temperature) if isinstance(temperature, str) else temperature
    return (_poly(t, PURE_WATER) + s * _poly(t, SALT_S) + F.pow(s, 1.5) * _poly(t, SALT_S15)
            + F.lit(SALT_S2) * s * s)


# Weiss 1970: natural logarithm of the oxygen, in ml/l, that seawater holds in balance with air. The terms are
# 1, 100/T, ln(T/100) and T/100 at the absolute temperature T, then 1, T/100 and its square times the salinity.
OXYGEN_FRESH = (-173.4292, 249.6339, 143.3483, -21.8492)
OXYGEN_SALT = (-0.033096, 0.014259, -0.0017000)
MG_PER_ML = 1.42903


def oxygen_solubility(salinity: Column, temperature: Column) -> Column:
    """Dissolved oxygen in mg/l of seawater in balance with air, from practical salinity and deg C."""
    t = (temperature + 273.15) / 100
    a, b, c, d = OXYGEN_FRESH
    return F.exp(F.lit(a) + b / t + c * F.log(t) + d * t + salinity * _poly(t, OXYGEN_SALT)) * MG_PER_ML
