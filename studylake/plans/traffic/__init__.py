"""Clickstream reports: visits, user journeys and audiences."""
