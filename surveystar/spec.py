"""Declarative description of a survey load: rules, fact columns and bridges.

Operators take their column names, sentinels and thresholds from a ``SurveySpec``
instead of hard-coding them, so another survey edition is a new spec, not new code.
``DEVELOPER_SURVEY`` is the preset for the developer-survey export.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class BridgeSpec:
    """One multi-select column loaded as a many-to-many bridge to a dimension."""

    column: str
    dimension: str
    bridge: str
    count_column: str | None = None


@dataclass(frozen=True)
class SurveySpec:
    key: str
    attention_column: str
    attention_answer: str
    branch_column: str
    branch_answer: str
    employment_column: str
    employment_answers: tuple[str, ...]
    currency_column: str
    amount_column: str
    usd_column: str
    pay_cap: float
    years_columns: tuple[str, ...]
    fact_columns: tuple[str, ...]
    drop_columns: tuple[str, ...]
    bridges: tuple[BridgeSpec, ...]
    missing_token: str = "NA"
    none_token: str = "None"
    list_delimiter: str = ";"
    count_ignored_items: tuple[str, ...] = ("", "NA")
    provenance_columns: tuple[str, ...] = ("source_file", "landed_at")
    extra: dict = field(default_factory=dict)

    @property
    def counted_bridges(self) -> tuple[BridgeSpec, ...]:
        return tuple(b for b in self.bridges if b.count_column)

    def bridge(self, name_or_column: str) -> BridgeSpec:
        for b in self.bridges:
            if name_or_column in (b.bridge, b.column):
                return b
        raise KeyError(f"no bridge or multi-select column named {name_or_column!r}")


# Employment answers accepted by the eligibility screen, compared to the whole cell.
EMPLOYMENT_ACCEPTED = (
    "Employed, full-time",
    "Employed, part-time",
    "Independent contractor, freelancer, or self-employed",
)

# Columns of the fact table `Respondent`, in their load order.
FACT_COLUMNS = (
    "ResponseId", "Age", "Employment", "RemoteWork", "EdLevel", "YearsCode", "YearsCodePro",
    "DevType", "OrgSize", "Country", "Currency", "CompTotal",
    "LanguageCount", "DatabaseCount", "CloudCount", "WebframeCount", "EmbeddedCount",
    "MiscTechCount", "DevToolCount", "CollabToolsCount", "OpSysCount", "AISearchDevCount",
    "AISelect", "AISent", "AIAcc", "AIComplex", "AIThreat", "ICorPM", "WorkExp", "Industry",
    "CompTotal(USD)",
)

# Survey columns the load never uses, as the survey's own headers name them. Matching
# ignores spaces and case, because exports join header words (`OpSysPersonal use`
# arrives as `OpSysPersonalUse`).
UNUSED_COLUMNS = (
    "MainBranch", "Check", "CodingActivities", "LearnCodeOnline", "TechDoc", "PurchaseInfluence",
    "BuyNewTool", "BuildvsBuy", "TechEndorse",
    "LanguageWantToWorkWith", "LanguageAdmired", "DatabaseWantToWorkWith", "DatabaseAdmired",
    "PlatformWantToWorkWith", "PlatformAdmired",
    "WebframeWantToWorkWith", "WebframeAdmired", "EmbeddedWantToWorkWith", "EmbeddedAdmired",
    "MiscTechWantToWorkWith", "MiscTechAdmired",
    "ToolsTechWantToWorkWith", "ToolsTechAdmired", "NEWCollabToolsWantToWorkWith",
    "NEWCollabToolsAdmired", "OpSysPersonal use", "OfficeStackAsyncHaveWorkedWith",
    "OfficeStackAsyncWantToWorkWith", "OfficeStackAsyncAdmired", "OfficeStackSyncHaveWorkedWith",
    "OfficeStackSyncWantToWorkWith", "OfficeStackSyncAdmired",
    "AISearchDevWantToWorkWith", "AISearchDevAdmired", "NEWSOSites", "SOVisitFreq", "SOAccount",
    "SOPartFreq", "SOHow", "SOComm", "AIBen",
    "AINextMuch more integrated", "AINextNo change", "AINextMore integrated",
    "AINextLess integrated", "AINextMuch less integrated", "AIEthics",
    "AIChallenges", "TBranch", "Knowledge_1", "Knowledge_2", "Knowledge_3", "Knowledge_4",
    "Knowledge_5", "Knowledge_6", "Knowledge_7", "Knowledge_8",
    "Knowledge_9", "Frequency_1", "Frequency_2", "Frequency_3", "TimeSearching", "TimeAnswering",
    "Frustration", "ProfessionalTech", "ProfessionalCloud",
    "ProfessionalQuestion", "JobSatPoints_1", "JobSatPoints_4", "JobSatPoints_5",
    "JobSatPoints_6", "JobSatPoints_7", "JobSatPoints_8",
    "JobSatPoints_9", "JobSatPoints_10", "JobSatPoints_11", "SurveyLength", "SurveyEase",
    "ConvertedCompYearly", "JobSat",
)

# The 14 multi-select columns loaded as bridges: source column, dimension, bridge table and,
# for ten of them, the fact column holding the per-row item count.
DEVELOPER_BRIDGES = (
    BridgeSpec("LearnCode", "LearnCode", "RespondentLearnCode"),
    BridgeSpec("LanguageHaveWorkedWith", "ProgrammingLanguage", "RespondentLanguage", "LanguageCount"),
    BridgeSpec("DatabaseHaveWorkedWith", "Database", "RespondentDatabase", "DatabaseCount"),
    BridgeSpec("PlatformHaveWorkedWith", "Cloud", "RespondentCloud", "CloudCount"),
    BridgeSpec("WebframeHaveWorkedWith", "WebFramework", "RespondentWebFramework", "WebframeCount"),
    BridgeSpec("EmbeddedHaveWorkedWith", "EmbeddedSystem", "RespondentEmbeddedSystem", "EmbeddedCount"),
    BridgeSpec("MiscTechHaveWorkedWith", "MiscTech", "RespondentMiscTech", "MiscTechCount"),
    BridgeSpec("ToolsTechHaveWorkedWith", "DevTool", "RespondentDevTool", "DevToolCount"),
    BridgeSpec("NEWCollabToolsHaveWorkedWith", "IDE", "RespondentIDE", "CollabToolsCount"),
    BridgeSpec("OpSysProfessionalUse", "OS", "RespondentOS", "OpSysCount"),
    BridgeSpec("AISearchDevHaveWorkedWith", "AITool", "RespondentAITool", "AISearchDevCount"),
    BridgeSpec("AIToolCurrentlyUsing", "DevWorkflow", "RespondentAIDevWorkflowUsing"),
    BridgeSpec("AIToolInterestedInUsing", "DevWorkflow", "RespondentAIDevWorkflowInterested"),
    BridgeSpec("AIToolNotInterestedInUsing", "DevWorkflow", "RespondentAIDevWorkflowNotInterested"),
)

DEVELOPER_SURVEY = SurveySpec(
    key="ResponseId",
    attention_column="Check",
    attention_answer="Apples",
    branch_column="MainBranch",
    branch_answer="I am a developer by profession",
    employment_column="Employment",
    employment_answers=EMPLOYMENT_ACCEPTED,
    currency_column="Currency",
    amount_column="CompTotal",
    usd_column="CompTotal(USD)",
    pay_cap=1_000_000.0,
    years_columns=("YearsCode", "WorkExp"),
    fact_columns=FACT_COLUMNS,
    drop_columns=UNUSED_COLUMNS,
    bridges=DEVELOPER_BRIDGES,
)
