"""Reusable DataFrame operators.

Every operator takes DataFrames and returns a DataFrame; nothing is collected to the driver.
"""
