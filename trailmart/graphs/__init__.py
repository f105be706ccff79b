"""Iterative graph algorithms over logins, page transitions and traffic source journeys."""
