"""The four fraud detection rules, implemented as DataFrame transformations.

==== ===========================================================================================
Type A transaction is flagged if
==== ===========================================================================================
1    the cardholder's passport is blacklisted or expired on the transaction date
2    the account agreement has expired and rule 1 does not apply
3    the card's previous transaction, at most an hour earlier, was in a different city
4    it is approved right after two declines, with decreasing amounts, all within 20 minutes
==== ===========================================================================================
"""

INVALID_PASSPORT = "1"
EXPIRED_ACCOUNT = "2"
CITY_HOP = "3"
AMOUNT_PROBING = "4"

EVENT_TYPES = (INVALID_PASSPORT, EXPIRED_ACCOUNT, CITY_HOP, AMOUNT_PROBING)
