"""Household energy bidding jobs: hourly meter table, past bid outcomes,
next-day load profile and the next-day bid plan."""
