"""Export file routing prefixes and header alias maps.

The admissions office exports each entity from its own system; file names start
with an entity prefix and headers are the human labels of those systems. These
tables say how a file is routed to an entity and how each header label maps to
the canonical staging column. Header matching is exact (case, spaces and
underscores matter); underscore spellings that occur in exports are listed.
"""

from __future__ import annotations

# File-name prefixes (of the lower-cased stem) per folder, first match wins,
# in this order.
ROUTES = {
    "bak": [
        ("заявлени", "applications"),
        ("application", "applications"),
        ("балл", "scores"),
        ("ball", "scores"),
        ("договор", "contracts"),
        ("dogovor", "contracts"),
        ("критери", "criteria"),
        ("kriterii", "criteria"),
    ],
    "mag": [
        ("договор", "contracts"),
        ("dogovor", "contracts"),
        ("граф", "payment_schedules"),
        ("grafic", "payment_schedules"),
        ("квитанц", "payments"),
        ("kvitanc", "payments"),
        ("крит", "criteria"),
        ("crit", "criteria"),
        ("план", "admission_plan"),
        ("plan", "admission_plan"),
    ],
}

# Extensions of export files (matched exactly).
EXPORT_EXTENSIONS = (".csv", ".xlsx", ".xls")

# Header marking a column that is read and thrown away.
DROP = "_drop"

# Bachelor exports: header aliases per entity.
BACHELOR_ALIASES = {
    "applications": {
        "Статус ССПВО": "sspvo_status",
        "Уникальный код поступающего": "uniq_code",
        "Регистрационный номер": "reg_number",
        "Статус_ССПВО": "sspvo_status",
        "Уникальный_код_поступающего": "uniq_code",
        "Регистрационный_номер": "reg_number",
    },
    "scores": {
        "Номер": "nomer",
        "progpam": "program",
        "Без ВИ": "score_without_vi",
        "Без_ВИ": "score_without_vi",
        "Все ВИ пройдены": "all_vi_passed",
        "Все_ВИ_пройдены": "all_vi_passed",
        "code": "code_applicant",
        "Ранг5": "rank5",
        "Ранг6": "rank6",
        "Ранг7": "rank7",
        "Ранг8": "rank8",
        "Ранг9": "rank9",
        "Ранг10": "rank10",
        "Ранг11": "rank11",
        "Ранг12": "rank12",
        "Ранг13": "rank13",
        "Ранг": "_drop",
    },
    "contracts": {
        "Уникальный код поступающего": "uniq_code",
        "Уникальный_код_поступающего": "uniq_code",
        "BVI": "bvi",
        "EGE": "ege",
        "Individual_achievements": "individual_achievements",
        "id": "id_application",
    },
    "criteria": {
        "сцеп": "scep",
        "Направление подготовки": "direction",
        "Направление_подготовки": "direction",
        "Образовательная программа": "program_name",
        "Образовательная_программа": "program_name",
        "Критерий": "criteria_value",
    },
}

# Bachelor staging columns per entity; a header already equal to one of them is kept.
BACHELOR_COLUMNS = {
    "applications": [
        "id", "city", "full_name", "code_applicant", "priority", "specialization", "program",
        "reg_number", "uniq_code", "sspvo_status",
    ],
    "scores": [
        "nomer", "full_name", "code_applicant", "priority", "specialization", "program", "city",
        "score_without_vi", "all_vi_passed", "rank1", "rank2", "rank3", "rank4", "rank5", "rank6",
        "rank7", "rank8", "rank9", "rank10", "rank11", "rank12", "rank13",
    ],
    "contracts": [
        "dogovor", "contract_date", "full_name", "code_applicant", "uniq_code", "city", "payment_status",
        "name_parent", "number_parent", "specialization", "id_application", "program", "priority",
        "admission_plan", "bvi", "ege", "individual_achievements", "total",
    ],
    "criteria": ["scep", "direction", "program_name", "criteria_value"],
}

# Master exports: header label -> staging column, per entity.
MASTER_ALIASES = {
    "contracts": {
        "Есть файлы": "has_files",
        "Активен": "is_active",
        "Индекс способа заключения договор": "contract_index",
        "Есть ошибки заполнения": "has_errors",
        "Код": "contract_code",
        "Регистрационный номер": "applicant_code",
        "Статус оплаты": "payment_status",
        "Абитуриент": "applicant_name",
        "Дата заключения": "contract_date",
        "Источник": "source",
        "Филиал": "city",
        "Конкурсная группа": "specialization",
        "Факультет": "faculty",
        "Образовательная программа": "program_name",
        "Заявление": "application_text",
        "Заявка": "submission_type",
        "Вид оплаты": "payment_method",
        "Количество сторон": "party_count",
        "Тип заказчика": "customer_type",
        "Статус ИП": "ip_status",
        "Дата начала": "start_date",
        "Дата окончания": "end_date",
        "Комментарий": "comments",
        "Ответственный": "responsible",
        "Процент скидки (первый семестр)": "discount_percent",
        "Ссылка": "link",
        "Стоимость первого семестра (с учет": "semester_cost",
        "Сумма": "total_sum",
        "ФИО заказчика": "customer_name",
        "E-mail (физ. лицо)": "customer_email",
        "Email": "email",
    },
    "payment_schedules": {
        "Код": "schedule_code",
        "Владелец": "owner",
        "Стоимость первого семестра (с учет": "semester_cost",
        "Абитуриент": "applicant_name",
        "Регистрационный номер": "applicant_code",
        "Скидка": "discount_text",
        "Значение скидки": "discount_value",
        "Статус оплаты": "payment_status",
        "Рег. номер": "reg_number",
        "Процент скидки (первый семестр)": "discount_percent",
    },
    "payments": {
        "Номер": "payment_id",
        "Пометка удаления": "deletion_mark",
        "Дата": "payment_date_upload",
        "Сумма": "payment_amount",
        "Договор": "contract_code_ref",
        "Наименование для печати": "payment_name",
        "Специальность": "specialization_payment",
        "Регистрационный номер": "applicant_code",
        "Есть обеспечительный платеж": "has_security_payment",
        "Абитуриент": "applicant_name",
        "Дата платежа": "payment_date",
        "Комментарий": "payment_comments",
        "Тип оплаты": "payment_type",
        "Ответственный": "payment_responsible",
    },
    "criteria": {
        "Программа": "program_name",
        "Критерий": "criteria_id",
    },
    "admission_plan": {
        "Образовательная программа": "program_name",
        "Бюджетные места": "budget_seats",
        "по договорам": "contract_seats",
    },
}

# Key column of each staging table.
STAGING_KEYS = {
    "bak": {"applications": "id", "scores": "nomer", "contracts": "dogovor", "criteria": "scep"},
    "mag": {
        "contracts": "contract_code",
        "payment_schedules": "schedule_code",
        "payments": "payment_id",
        "criteria": ("program_name", "criteria_id"),
        "admission_plan": "program_name",
    },
}


# Landing table fed by each routed entity.
LANDING_TABLES = {
    ("bak", "applications"): "bak_applications",
    ("bak", "scores"): "bak_scores",
    ("bak", "contracts"): "bak_contracts",
    ("bak", "criteria"): "bak_criteria",
    ("mag", "contracts"): "mag_contracts",
    ("mag", "payment_schedules"): "mag_schedules",
    ("mag", "payments"): "mag_payments",
    ("mag", "criteria"): "mag_criteria",
    ("mag", "admission_plan"): "mag_plan",
}


def staging_columns(folder: str, entity: str) -> list[str]:
    """Business columns of the staging table of one entity, in table order."""
    if folder == "bak":
        return list(BACHELOR_COLUMNS[entity])
    seen: list[str] = []
    for col in MASTER_ALIASES[entity].values():
        if col not in seen:
            seen.append(col)
    return seen


def header_map(folder: str, entity: str) -> dict[str, str]:
    """Header label -> canonical column for one entity (``_drop`` marks discarded)."""
    if folder == "bak":
        mapping = {c: c for c in BACHELOR_COLUMNS.get(entity, [])}
        mapping.update(BACHELOR_ALIASES.get(entity, {}))
        return mapping
    return dict(MASTER_ALIASES.get(entity, {}))


def canonical_column(folder: str, entity: str, header: str) -> str | None:
    """Canonical column for one header cell, or None when the column is discarded."""
    col = header_map(folder, entity).get(header)
    return None if col in (None, DROP) else col
