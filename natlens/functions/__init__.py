"""Column expressions shared by the operators (all native, no Python per row)."""

from natlens.functions.ipaddr import ip_decode, ip_form, ip_from_int, ip_to_int

__all__ = ["ip_decode", "ip_form", "ip_from_int", "ip_to_int"]
