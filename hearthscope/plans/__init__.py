"""Plans that compose sources and operators into jobs."""
