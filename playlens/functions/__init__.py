"""Column expressions shared by the operators."""

from playlens.functions.columns import *
