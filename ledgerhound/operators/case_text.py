"""Text templates for draft suspicious activity reports (SARs)."""

from typing import NamedTuple


class Typology(NamedTuple):
    """A money laundering pattern, identified by a marker substring in an account's audit trail."""

    marker: str
    name: str
    narrative: str


# Findings are numbered in this order.
TYPOLOGIES = (
    Typology(
        "structuring",
        "STRUCTURING",
        "The account repeatedly sent amounts a little below the reporting threshold. "
        "A larger sum may have been divided so that no part of it had to be reported.",
    ),
    Typology(
        "high-risk country",
        "HIGH-RISK JURISDICTION EXPOSURE",
        "The account sent money under the code of a country on the high-risk list. "
        "The purpose of these payments and their final beneficiary need to be established.",
    ),
    Typology(
        "velocity",
        "VELOCITY ANOMALY",
        "On at least one day the account made more transfers than the rules allow for. "
        "Money that moves in quick succession is harder to follow back to its source.",
    ),
)

MISSING_PLACEHOLDER = "n/a"

# Downstream case management systems depend on these formats.
CASE_REFERENCE_TEMPLATE = "SAR-DRAFT-{account}-{day}"
FILENAME_TEMPLATE = "SAR_DRAFT_{account}.txt"
TRANSFER_LINE_TEMPLATE = "  {ts}  {amount} {currency}  {country}  {channel}"
FINDING_LINE_TEMPLATE = "{position}. {typology}: {narrative}"

DRAFT_TEMPLATE = """\
SUSPICIOUS ACTIVITY REPORT
Prepared: {run_time}
Status: DRAFT, not to be filed until an analyst has completed part F
Reference: {reference}

A. Subject
Account: {account}
Score: {score}/100
Level: {level}
Signals: {signals}

B. Outgoing transfers
Count: {total_txn}
Sum at face value: {total_amount}
Dates: {date_from} to {date_to}
Currencies: {currencies}
Countries: {countries}
Channels: {channels}

C. Largest transfers
{transfers}

D. Findings
{findings}

E. Regulatory basis
This draft is prepared under the Polish act of 1 March 2018 on countering money laundering and
terrorist financing. See also the FATF Recommendations, Directive (EU) 2018/1673 and, for
high-risk third countries, Delegated Regulation (EU) 2016/1675.

F. Analyst checklist
[ ] The transfers above agree with the account statements
[ ] The customer's due diligence file is current
[ ] Sanctions, PEP and press searches were run
[ ] The customer was asked about the activity

What happened, and how credible is the explanation?
____________________

Decision:
[ ] File the report with the financial intelligence unit (GIIF)
[ ] Restrict or close the account
[ ] Escalate for enhanced due diligence
[ ] Close the case without a report

Reasons: ____________________
Analyst, case number and date: ____________________
Supervisor and date: ____________________"""
